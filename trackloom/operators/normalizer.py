"""Convert messages into track records. Shared by all batch and streaming jobs.

Events are parsed once, joined to their rule with a size-checked broadcast join and converted in the same stage.
This avoids shuffling them, regardless of skew in event names.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom import kinds
from trackloom.conventions import ACCOUNT_MEMBER, DEFAULTS, TIME_MEMBER, Conventions
from trackloom.operators import mapping
from trackloom.operators.events import (
    event_document,
    with_event_names,
    with_column_evaluated_once,
)
from trackloom.operators.joins import Lookup
from trackloom.operators.rule_documents import (
    OFF,
    is_broken,
    is_usable,
    parse_rule_documents,
)

# Possible outcomes for a message, in order of precedence.
INVALID = "invalid"
UNMAPPED = "unmapped"
BROKEN_RULE = "broken_rule"
BAD_VALUE = "bad_value"
EMITTED = "emitted"
OUTCOMES = (INVALID, UNMAPPED, BROKEN_RULE, BAD_VALUE, EMITTED)

# Outcomes for events that matched a rule but failed conversion.
REJECTED = (BROKEN_RULE, BAD_VALUE)

_EVENT_TEMP_COLUMNS = (
    "document",
    "verbatim",
    "is_event",
    "is_plain",
    "is_aliased",
    "results",
)
_RULE_TEMP_COLUMNS = ("valid_from", "valid_to", "status", "mappings")


def is_effective_at(timestamp: Column) -> Column:
    """Return whether ``timestamp`` falls within a rule version's validity period."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    return (
        timestamp.isNotNull()
        & (start.isNull() | (start <= timestamp))
        & (end.isNull() | (timestamp < end))
    )


def is_emitted() -> Column:
    """Return whether a message produced a record."""
    return F.col("outcome") == EMITTED


class Normalizer:
    """Parses a rule set once and applies it to any number of tables, streams or batches.

    Args:
        rules: ``event_name`` and ``ta_format``, with one row per name. If it has ``valid_from`` and ``valid_to``,
            it is treated as a version history, and each message uses the version in effect at its arrival time.
            Extra columns, such as ``rule_version``, are passed through to the output.
        conventions: see :class:`trackloom.conventions.Conventions`.
        only_kinds: evaluate only mappings of these kinds, for jobs that do not need complete records.
        also_targets: also evaluate mappings with these targets, regardless of kind.
    """

    def __init__(
        self,
        rules: DataFrame,
        conventions: Conventions = DEFAULTS,
        *,
        only_kinds: tuple[str, ...] = (),
        also_targets: Collection[str] = (),
    ) -> None:
        self.conventions = conventions
        required_kinds = (
            only_kinds if only_kinds and not also_targets else kinds.TOP_LEVEL
        )
        self._results = mapping.results(conventions, required_kinds)
        self._is_history = "valid_from" in rules.columns
        self._is_partial = bool(only_kinds)
        parsed_df = (
            parse_rule_documents(rules, conventions.lenient)
            .withColumnRenamed("event_name", "rule_key")
            .drop("ta_format")
        )
        if only_kinds:
            parsed_df = parsed_df.withColumn(
                "mappings",
                F.filter(
                    "mappings",
                    lambda entry: entry["kind"].isin(*only_kinds)
                    | entry["target"].isin(*also_targets),
                ),
            )
        self._rules = Lookup(parsed_df.withColumns(mapping.rule_columns()))

    @classmethod
    def for_members(
        cls, rules: DataFrame, *targets: str, conventions: Conventions = DEFAULTS
    ) -> Normalizer:
        """Create a cheaper normalizer that gives accurate outcomes but only the record fields in ``targets``."""
        return cls(rules, conventions, only_kinds=kinds.FALLIBLE, also_targets=targets)

    @property
    def rules(self) -> DataFrame:
        """The parsed rules, keyed by ``rule_key``, with their ``status`` and ``mappings``."""
        return self._rules.rows

    def _record(self) -> Column:
        if self._is_partial:
            raise ValueError(
                "a normalizer that evaluates only some mappings cannot give whole records"
            )
        return mapping.record_json(self.conventions)

    def _judge(self, parsed_df: DataFrame) -> DataFrame:
        flagged_df = parsed_df.withColumns(
            {
                "is_event": F.isnotnull("event_name") | F.isnotnull("document"),
                "is_plain": F.isnotnull("event_name") & F.isnull("document"),
                "is_aliased": F.col("event_name") != F.col("rule_key"),
            }
        )
        joined_df = self._rules.join(
            flagged_df,
            ["rule_key"],
            "left",
            salt_by="message_id" if "message_id" in parsed_df.columns else "payload",
            condition=(
                is_effective_at(F.col("arrived_at")) if self._is_history else None
            ),
        )
        outcome = (
            F.when(~F.col("is_event"), INVALID)
            .when(F.isnull("status") | (F.col("status") == OFF), UNMAPPED)
            .when(is_broken(), BROKEN_RULE)
            .when(mapping.has_failure(), BAD_VALUE)
            .otherwise(EMITTED)
        )
        converted_df = with_column_evaluated_once(joined_df, "results", self._results)
        return converted_df.withColumn("outcome", outcome)

    def outcomes(self, messages: DataFrame) -> DataFrame:
        """Parse every message and add its ``outcome``, its rule's ``mappings`` and their ``results``."""
        return self._judge(with_event_names(messages, self.conventions)).withColumn(
            "document", event_document()
        )

    def emitted(self, messages: DataFrame) -> DataFrame:
        """Return the emitted :meth:`outcomes`. Read their fields with :func:`trackloom.operators.mapping.member`."""
        return self.outcomes(messages).filter(is_usable() & ~mapping.has_failure())

    def convert(self, messages: DataFrame) -> DataFrame:
        """Return every message with its ``outcome`` and, where applicable, its JSON ``record`` or ``failed_targets``.

        Rows with a record also have ``account_id``, ``event_time`` and ``property_count``.
        """
        record_columns = {
            "account_id": mapping.member(ACCOUNT_MEMBER),
            "event_time": mapping.member(TIME_MEMBER),
            "property_count": mapping.property_count(),
            "record": self._record(),
        }
        columns = {
            name: F.when(is_emitted(), value) for name, value in record_columns.items()
        }
        columns["failed_targets"] = F.when(
            F.col("outcome") == BAD_VALUE, mapping.failed_targets()
        )
        temp_columns = (
            *_EVENT_TEMP_COLUMNS,
            *_RULE_TEMP_COLUMNS,
            *mapping.rule_columns(),
        )
        return self.outcomes(messages).withColumns(columns).drop(*temp_columns)

    def records(self, messages: DataFrame) -> DataFrame:
        """Return the rows from :meth:`convert` that have a record."""
        return (
            self.convert(messages)
            .filter(is_emitted())
            .drop("outcome", "failed_targets")
        )

    def covered(self, events: DataFrame) -> DataFrame:
        """Return the parsed events whose rule key matches a rule, even a disabled or invalid one."""
        return self._rules.join(events, ["rule_key"], "left_semi")

    def with_record(self, events: DataFrame, output_col: str) -> DataFrame:
        """Add each parsed event's record, or null, as ``output_col``. Used to compare rule sets without reparsing."""
        record = F.when(is_emitted(), self._record())
        return self._judge(events).select(*events.columns, record.alias(output_col))


def explode_results(
    outcomes: DataFrame, *keep_cols: str | Column, **extra_arrays: Column
) -> DataFrame:
    """Return one row per message and evaluated mapping, with ``keep_cols``, ``target``, ``kind`` and ``result``.

    ``extra_arrays`` maps output column names to additional arrays with one element per mapping.
    """
    arrays = {
        "target": F.col("targets"),
        "kind": F.col("kinds"),
        "result": F.col("results"),
        **extra_arrays,
    }
    return outcomes.select(
        *keep_cols, F.inline(F.arrays_zip(*arrays.values())).alias(*arrays)
    )
