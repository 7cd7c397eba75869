"""Detect type conflicts and changes in the output schema seen by downstream consumers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackloom import kinds
from trackloom.conventions import NAME_MEMBER, TOP_LEVEL_MARKER
from trackloom.functions.expressions import null_if_empty, lookup_constant
from trackloom.functions.json_values import json_type
from trackloom.functions.plain_json import mask_plain_values
from trackloom.operators import mapping
from trackloom.operators.events import select_evaluated_once, with_document
from trackloom.operators.normalizer import Normalizer, explode_results
from trackloom.operators.records import stored_member, stored_properties
from trackloom.session import materialize
from trackloom.sources.tables import Tables


def _member_counts(tables: Tables, group_key: Column) -> DataFrame:
    """Count current records by ``group_key`` (as ``owner``), ``property`` (null for top-level members) and type."""
    emitted = (
        Normalizer(tables.current_rules())
        .emitted(tables.messages())
        .withColumn("owner", group_key)
    )
    # Pre-aggregate records with the same members before exploding.
    schema_counts = (
        emitted.withColumn("results", F.transform("results", F.isnotnull))
        .groupBy("owner", "targets", "kinds", "results")
        .agg(F.count("*").alias("records"))
    )
    return (
        explode_results(schema_counts, "owner", "records")
        .filter("result")
        .groupBy("owner", "target", "kind")
        .agg(F.sum("records").alias("records"))
        .select(
            "owner",
            F.when(~F.col("target").contains(TOP_LEVEL_MARKER), F.col("target")).alias(
                "property"
            ),
            lookup_constant(F.col("kind"), kinds.JSON_TYPES).alias("json_type"),
            "records",
        )
    )


def property_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties emitted with conflicting types, which a sink enforcing one type per property would reject.

    Returns one row per conflicting property and type; ``is_main`` marks the most frequent type.
    """
    property_window = Window.partitionBy("property")
    return (
        _member_counts(Tables(spark, data_dir), F.col("rule_key"))
        .filter(F.isnotnull("property"))
        .groupBy("property", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("rule_keys"),
            F.min("owner").alias("first_rule_key"),
        )
        .withColumns(
            {
                "is_main": F.row_number().over(
                    property_window.orderBy(F.desc("records"), "json_type")
                )
                == 1,
                "types": F.count("*").over(property_window),
            }
        )
        .filter("types > 1")
        .drop("types")
    )


def output_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report properties added, removed or retyped between the archived output and the current rules' output.

    Only event names that occur on both sides are compared.
    """
    tables = Tables(spark, data_dir)
    masked_payloads = (
        tables.deliveries()
        .select(mask_plain_values(F.col("payload"), NAME_MEMBER).alias("payload"))
        .distinct()
    )
    archived = (
        select_evaluated_once(
            with_document(masked_payloads),
            stored_member(NAME_MEMBER).alias("event_name"),
            stored_properties().alias("properties"),
        )
        .filter(F.isnotnull("properties"))
        .select("event_name", F.explode_outer("properties").alias("property", "value"))
        .select(
            "event_name",
            "property",
            json_type(F.col("value")).alias("json_type"),
            F.lit(False).alias("is_new"),
        )
        .distinct()
    )
    current = _member_counts(tables, mapping.member(NAME_MEMBER)).select(
        F.col("owner").alias("event_name"),
        "property",
        "json_type",
        F.lit(True).alias("is_new"),
    )
    combined = materialize(archived.unionByName(current))
    shared_names = (
        combined.groupBy("event_name")
        .agg((F.min("is_new") != F.max("is_new")).alias("both"))
        .filter("both")
    )

    def collect_types(condition: Column) -> Column:
        return null_if_empty(
            F.array_join(
                F.sort_array(F.collect_set(F.when(condition, F.col("json_type")))), ","
            )
        )

    change = (
        F.when(F.isnull("old_types"), "added")
        .when(F.isnull("new_types"), "removed")
        .otherwise("retyped")
    )
    return (
        combined.filter(F.isnotnull("property"))
        .groupBy("event_name", "property")
        .agg(
            collect_types(~F.col("is_new")).alias("old_types"),
            collect_types(F.col("is_new")).alias("new_types"),
        )
        .filter(~F.col("old_types").eqNullSafe(F.col("new_types")))
        .join(shared_names, "event_name", "left_semi")
        .select(
            "event_name", "property", change.alias("change"), "old_types", "new_types"
        )
    )
