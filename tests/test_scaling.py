"""Tests that query plans scale and that skew-handling operators distribute hot keys across many tasks."""

from __future__ import annotations

import re
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import assert_rows, message, write_tables
from tests.model import conversion_jobs, record_jobs, traffic_jobs
from trackloom import Normalizer, Tables
from trackloom.jobs import available_jobs
from trackloom.operators.components import component_roots
from trackloom.operators.joins import BROADCAST_LIMIT_SETTING, Lookup, salted_join
from trackloom.operators.similarity import find_similar_sets
from trackloom.operators.stripes import count_in_quadrants, with_stripe
from trackloom.session import get_shared_dir
from trackloom.sources.tables import repartition_if_needed


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.debug.maxToStringFields", "1000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("rules", [Tables.current_rules, Tables.rule_versions])
def test_events_are_parsed_once_and_converted_without_shuffle_or_python_udfs(
    spark, traffic, plan_of, rules
):
    tables = Tables(spark, traffic.folder)
    plan = plan_of(
        Normalizer(rules(tables))
        .records(tables.read("raw_events"))
        .select("message_id", "record")
    )
    assert len(re.findall(r"concat\(\[, [^,]*payload#", plan)) == 1
    assert plan.count("BroadcastHashJoin") == plan.count("Exchange") == 1
    assert "Python" not in plan and "message_key" not in plan


def test_message_filters_are_pushed_down_to_scan(spark, traffic, plan_of):
    tables = Tables(spark, traffic.folder)
    converted = Normalizer(tables.current_rules()).convert(tables.messages())
    assert "EqualTo(topic_partition,3)" in plan_of(
        converted.filter("topic_partition = 3")
    )


def test_input_with_enough_partitions_is_not_shuffled(spark):
    df = spark.range(0, 100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_if_needed(df) is df


def test_table_with_one_large_row_group_is_parsed_on_all_cores(
    spark, tmp_path, configure
):
    cores = spark.sparkContext.defaultParallelism
    tables = Tables(
        spark,
        write_tables(
            tmp_path, raw_events=[message(index, "{}") for index in range(500 * cores)]
        ),
    )
    configure("spark.sql.files.openCostInBytes", "1")
    assert max_partition_share(tables.read("raw_events")) == 1
    assert max_partition_share(tables.messages()) < 1.5 / cores


@pytest.fixture
def hot_facts(spark):
    return spark.range(9000).select(
        F.col("id").alias("message_id"),
        F.least(F.col("id") % 90, F.lit(30)).alias("key"),
    )


def test_lookup_over_broadcast_limit_uses_salted_join(
    spark, hot_facts, configure, many_tasks, plan_of
):
    configure(BROADCAST_LIMIT_SETTING, "10")
    joined = Lookup(spark.range(31).toDF("key")).join(hot_facts, ["key"])
    assert "Broadcast" not in plan_of(joined)
    assert joined.columns == hot_facts.columns and joined.count() == 9000
    assert max_partition_share(joined) < 0.25


def test_large_lookup_replicates_rows_only_for_used_salts(
    spark, hot_facts, configure, plan_of
):
    configure(BROADCAST_LIMIT_SETTING, "10")
    lookup = Lookup(spark.range(31).toDF("key"))
    assert "explode" not in plan_of(lookup.join(hot_facts, ["key"]))
    assert lookup.join(hot_facts, ["key"], read_once=True).count() == 9000


def test_salted_join_distributes_hot_key(spark, hot_facts, configure, many_tasks):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined = salted_join(
        hot_facts,
        spark.range(1, 31).selectExpr("id AS key", "-id AS detail"),
        "key",
        "message_id",
        "left",
    )
    assert (
        joined.count()
        == joined.filter("detail = -key OR (key = 0 AND detail IS NULL)").count()
        == 9000
    )
    assert max_partition_share(joined) < 0.25


def test_stripes_distribute_hot_key(hot_facts, many_tasks):
    assert (
        max_partition_share(with_stripe(hot_facts, "stripe", "key", "message_id"))
        < 0.25
    )


@pytest.mark.parametrize(
    "expected",
    [
        conversion_jobs.rule_as_of,
        conversion_jobs.normalize_fail_fast,
        conversion_jobs.normalize_event_stream,
    ],
)
def test_jobs_match_reference_model_with_broadcast_disabled(
    spark, awkward, configure, expected
):
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_rows(
        available_jobs()[expected.__name__](spark, awkward.folder), expected(awkward)
    )


@pytest.mark.parametrize(
    "expected",
    [
        traffic_jobs.counter_gap_audit,
        traffic_jobs.consumer_lag,
        record_jobs.reminder_funnel,
    ],
)
def test_jobs_match_reference_model_when_key_spans_many_partitions(
    spark, awkward, configure, many_tasks, expected
):
    configure("spark.sql.shuffle.partitions", "40")
    assert_rows(
        available_jobs()[expected.__name__](spark, awkward.folder), expected(awkward)
    )


@pytest.mark.parametrize("extent", [2, 1000])
def test_quadrant_counts_with_few_and_many_ties(spark, many_tasks, extent):
    rng = Random(extent)

    def generate_points(count: int) -> list[tuple]:
        return [
            (
                rng.choice([0, 0, 0, 1, count]),
                *(2**62 - rng.randrange(extent) for _ in "xy"),
            )
            for _ in range(count)
        ]

    def compute_expected(key: int, x: int, y: int) -> tuple:
        matching_ys = [
            point[2]
            for point in points
            if point[0] == key and point[1] >= x and point[2] <= y
        ]
        return key, x, y, len(matching_ys), min(matching_ys, default=None)

    points = generate_points(1500)
    probes = generate_points(400)
    dfs = [
        spark.createDataFrame(rows, "key bigint, x bigint, y bigint")
        for rows in (points, probes)
    ]
    assert_rows(
        count_in_quadrants(*dfs), [compute_expected(*probe) for probe in set(probes)]
    )


def test_connected_components_of_long_chains_and_star_graph(spark, many_tasks):
    shuffled = Random(5).sample(range(1000, 1300), 300)
    edges = [
        *pairwise(range(300)),
        *pairwise(shuffled),
        *((2999, leaf) for leaf in range(2000, 2500)),
        (1, 0),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high int, low int"
    )
    nodes = {node for edge in edges for node in edge}
    assert_rows(
        component_roots(edges_df),
        [(node, node // 1000 * 1000) for node in nodes if node % 1000],
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similar_sets_match_brute_force_comparison(spark, many_tasks, threshold):
    rng = Random(6)
    sets = {name: set(rng.sample(range(11), rng.randint(1, 10))) for name in range(120)}
    elements = spark.createDataFrame(
        [(name, item) for name in sets for item in sets[name]], "name int, element int"
    )
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    expected = [
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in pairs
        if Fraction(overlap, union) >= threshold
    ]
    assert_rows(find_similar_sets(elements, threshold), expected)


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
