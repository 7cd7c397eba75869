"""Tests that plain JSON uses the fast-path parser and produces the same results as the general parser."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import as_json, assert_rows, at, event, message, write_tables
from tests.model.dataset import Dataset
from trackloom.conventions import Conventions
from trackloom.functions import conversions
from trackloom.jobs import available_jobs
from trackloom.operators import events

RULES = {
    **{
        tag: {"v": ["x", tag]}
        for tag in ("String", "Number", "Boolean", "Date", "Array")
    },
    "wrapped": {"v": ["x", "JSONARRAY", "0"]},
    "nested": {
        "v": [{"text": ["x", "String"], "none": ["x,y", "String"]}, "JSONARRAY", "1"]
    },
}


@pytest.fixture(scope="module")
def plain(tmp_path_factory) -> Dataset:
    rule = {
        "#event_name": ["_eventname", "String"],
        "n": ["x", "Number"],
        "ids": ["ids", "Array"],
    }
    fields = {"ids": {"ids": [{"id": 7}]}, "plain_marker": True}
    return Dataset(
        write_tables(
            tmp_path_factory.mktemp("plain"),
            {"e": rule},
            raw_events=[
                message(index, event("e", x=x, **fields))
                for index, x in enumerate([1, 2.5, "a", None])
            ],
            staged_rules=[(1, "e", as_json(rule | {"n": ["x", "String"]}))],
            track_archive=[
                (1, at(0), as_json({"#event_name": "e", "properties": {"n": "1"}}))
            ],
        )
    )


@pytest.fixture
def general_parser_refuses(monkeypatch):
    """Fail any job that passes a string containing ``plain_marker`` to the general parser."""
    original_parse = events._parsed

    def fail_on_marker(column: str):
        return F.when(
            F.col(column).contains("plain_marker"), F.raise_error("not spared")
        ).otherwise(original_parse(column))

    monkeypatch.setattr(events, "_parsed", fail_on_marker)


def test_short_decimals_round_trip_through_double(spark):
    decimal_text = F.regexp_replace(
        (F.col("id").cast("decimal(7,0)") / 1000).cast("string"), "0+$", ""
    )
    fractions = spark.range(10_000_000).filter("id % 1000 != 0")
    assert (
        fractions.filter(
            decimal_text.cast("double").cast("string") != decimal_text
        ).count()
        == 0
    )


def test_schema_comparison_skips_general_parser_for_plain_events(
    spark, plain, general_parser_refuses
):
    changes = available_jobs()["output_schema_changes"](spark, plain.folder)
    assert_rows(
        changes,
        [
            ("e", "n", "retyped", "string", "number"),
            ("e", "ids", "added", None, "array"),
        ],
    )


def test_plain_wrapped_list_skips_json_normalization(spark, monkeypatch):
    monkeypatch.setattr(
        conversions, "strict_json", lambda text: F.raise_error(text).cast("string")
    )
    ids = conversions.to_list(F.col("value"), F.lit("ids"), Conventions(lenient=True))
    assert_rows(
        spark.createDataFrame(['{"ids":[{"id":7}]}'], "string").select(ids),
        [('["7"]',)],
    )
