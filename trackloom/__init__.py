"""Rule-driven conversion of JSON event streams into track records, on Apache Spark."""

from trackloom.conventions import Conventions
from trackloom.operators.normalizer import Normalizer
from trackloom.session import build_session
from trackloom.sources.tables import Tables

__all__ = ["Conventions", "Normalizer", "Tables", "build_session"]
