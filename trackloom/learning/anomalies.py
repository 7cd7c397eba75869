"""Anomaly detection for records that convert successfully but contain outlier numbers or timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackloom import kinds
from trackloom.functions.json_values import member_texts
from trackloom.functions.times import record_day, utc_day
from trackloom.operators.joins import Lookup
from trackloom.operators.normalizer import Normalizer, explode_results
from trackloom.session import SKETCH_AGGREGATION_CONF, default_options, new_temp_path
from trackloom.sources.outputs import store
from trackloom.sources.tables import Tables

# Minimum sample sizes at which a single outlier cannot be a group's median, a quartile, or its 5th or 95th percentile.
_FOR_MEDIAN, _FOR_QUARTILES, _FOR_TAILS = 3, 5, 30
# The ratio (p95 - median) / (p75 - median) for a normal distribution.
_TAIL_PER_QUARTILE = 2.44
# Weight of the pooled spread, as a pseudo-count, when shrinking a group's spread toward it.
_POOL_WEIGHT = 4
# Lower bound on the spread (a factor of e), so that a near-constant target does not flag every small change.
_MIN_SPREAD = 1.0

# The ``grouping_id`` values of the rollup levels that have a baseline.
_RULE_KEY_LEVEL = 0
_FIELD_LEVEL = 1
_KIND_LEVEL = 3


def _signed_log(value: Column) -> Column:
    """Apply a signed log transform, which makes monetary amounts and counts roughly symmetric."""
    return F.signum(value) * F.log1p(F.abs(value))


def _extract_values(kind: Column, result: Column, children: Column) -> Column:
    """Return ``(child, kind, value_text)`` for a mapping's result, or for each child if it built a nested object."""

    def build_entry(child: Column, value_kind: Column, text: Column) -> Column:
        return F.struct(
            child.alias("child"), value_kind.alias("kind"), text.alias("value_text")
        )

    def extract_child(child: Column) -> Column:
        text = F.try_element_at(member_texts(F.try_parse_json(result)), child["target"])
        return build_entry(
            child["target"], child["kind"], F.when(child["kind"] == kinds.NUMBER, text)
        )

    return F.coalesce(
        F.transform(children, extract_child),
        F.array(build_entry(F.lit(None).cast("string"), kind, result)),
    )


def measurements(messages_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return one row per number or timestamp in a record, with its ``field`` and ``magnitude``.

    Nested numbers are included. Timestamps are measured in days from the event's arrival.
    """
    text = F.col("value_text")
    kind = F.col("kind")
    event_cols = ["message_id", "rule_key", "arrived_at"]
    days = F.datediff(record_day(text), utc_day("arrived_at"))
    magnitude = _signed_log(
        F.when(kind == kinds.DATE, days).otherwise(text.try_cast("double"))
    ).alias("magnitude")
    return (
        explode_results(
            Normalizer.for_members(rules_df).emitted(messages_df),
            *event_cols,
            children=F.col("mappings.children"),
        )
        .select(
            *event_cols,
            "target",
            F.inline(_extract_values(kind, F.col("result"), F.col("children"))),
        )
        .filter(kind.isin(kinds.NUMBER, kinds.DATE) & text.isNotNull())
        .select(
            "message_id",
            "rule_key",
            kind,
            F.struct(kind, "target", "child").alias("field"),
            text,
            magnitude,
        )
    )


def _compute_summary_stats(measurements_df: DataFrame) -> DataFrame:
    """Compute the median and the spread ``below`` and ``above`` it, rolled up by kind, field and rule key."""
    quantiles = F.percentile_approx("magnitude", [0.05, 0.25, 0.5, 0.75, 0.95], 1000)
    sample_count = F.count("*")

    def estimate_spread(tail_index: int, quartile_index: int) -> Column:
        tail_spread, quartile_spread = (
            F.abs(quantiles[i] - quantiles[2]) for i in (tail_index, quartile_index)
        )
        return F.when(sample_count >= _FOR_TAILS, tail_spread).otherwise(
            quartile_spread * _TAIL_PER_QUARTILE
        )

    return measurements_df.rollup("kind", "field", "rule_key").agg(
        F.grouping_id().alias("level"),
        sample_count.alias("examples"),
        quantiles[2].alias("median"),
        estimate_spread(0, 1).alias("below"),
        estimate_spread(4, 3).alias("above"),
    )


def learn_baselines(measurements_df: DataFrame) -> Lookup:
    """Estimate the ``median`` magnitude and the spread ``below`` and ``above`` it for every rule key and field.

    The smaller a group, the more its spread shrinks toward that of the same field across rule keys, which in turn
    shrinks toward that of all fields of its kind. Groups of only one or two values also use the pooled median.
    """
    pool_windows = Window.partitionBy("kind"), Window.partitionBy("kind", "field")
    group_weight = F.greatest(F.col("examples") - _FOR_QUARTILES + 1, F.lit(0))
    capped_weight = F.when(
        F.col("level") == _RULE_KEY_LEVEL, F.least(group_weight, F.lit(_FOR_TAILS))
    ).otherwise(0)

    def shrink_spread(side: str) -> Column:
        spread = F.lit(_MIN_SPREAD)
        pooled_sums = [
            (F.sum(capped_weight * F.col(side)).over(w), F.sum(capped_weight).over(w))
            for w in pool_windows
        ]
        for total, weight in [*pooled_sums, (group_weight * F.col(side), group_weight)]:
            spread = (total + _POOL_WEIGHT * spread) / (weight + _POOL_WEIGHT)
        # Widen the spread for small samples, whose median is itself uncertain.
        return (
            F.greatest(spread, F.lit(_MIN_SPREAD)) * (1 + 2 / F.col("examples"))
        ).alias(side)

    def get_baseline(level: int, min_samples: int) -> Column:
        return F.when(
            (F.col("level") == level) & (F.col("examples") >= min_samples),
            F.col("baseline"),
        )

    pooled_baselines = F.max(get_baseline(_FIELD_LEVEL, _FOR_MEDIAN)).over(
        pool_windows[1]
    ), F.max(get_baseline(_KIND_LEVEL, 1)).over(pool_windows[0])
    baselines_df = (
        _compute_summary_stats(measurements_df)
        .withColumn(
            "baseline",
            F.struct("median", shrink_spread("below"), shrink_spread("above")),
        )
        .withColumn(
            "baseline",
            F.coalesce(get_baseline(_RULE_KEY_LEVEL, _FOR_MEDIAN), *pooled_baselines),
        )
        .filter(F.col("level") == _RULE_KEY_LEVEL)
        .select("rule_key", "field", "baseline.*")
    )
    with default_options(measurements_df.sparkSession, SKETCH_AGGREGATION_CONF):
        return Lookup(baselines_df)


def flag_anomalies(
    measurements_df: DataFrame, baselines: Lookup, threshold: float
) -> DataFrame:
    """Return the measurements whose ``score`` exceeds ``threshold``.

    Every measurement is scored by its distance from the median, divided by the baseline spread on that side.
    """
    deviation = F.col("magnitude") - F.col("median")
    return (
        baselines.join(measurements_df, ["rule_key", "field"])
        .select(
            "message_id",
            "rule_key",
            "field.target",
            "field.child",
            "value_text",
            F.when(deviation > 0, "too_high").otherwise("too_low").alias("anomaly"),
            F.greatest(deviation / F.col("above"), -deviation / F.col("below")).alias(
                "score"
            ),
        )
        .filter(F.col("score") > threshold)
    )


def detect_event_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Learn a baseline for each numeric and timestamp field per rule key, and return the outliers."""
    tables = Tables(spark, data_dir)
    measurements_df = store(
        measurements(tables.messages(), tables.current_rules()),
        new_temp_path(spark, "measurements"),
    )
    return flag_anomalies(measurements_df, learn_baselines(measurements_df), threshold)
