"""Suggest a type conversion for each event field, based on how existing rules map similar fields."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackloom import kinds
from trackloom.functions.conversions import FALSE_TEXTS, TRUE_TEXTS
from trackloom.operators.events import explode_field_texts, parse_named_events
from trackloom.operators.rule_documents import mapping_catalog
from trackloom.session import materialize, materialize_with_metric
from trackloom.sources.tables import Tables

# Single-field conversion kinds, mapped to their tags.
CLASSES = {
    kinds.STRING: "String",
    kinds.NUMBER: "Number",
    kinds.BOOLEAN: "Boolean",
    kinds.DATE: "Date",
    kinds.LIST: "Array",
    kinds.WRAPPED_ARRAY: kinds.MODAL_TAG,
}
_HOLD_OUT_EVERY = 5
_SHARE_THRESHOLDS = (0.1, 0.5, 0.9)


def _classify_value_format(text: Column) -> Column:
    """Classify a value into one of the format categories used to choose its conversion."""
    return (
        F.when(text == "", "empty")
        .when(text.isin("0", "1"), "bit")
        .when(text.isin(*TRUE_TEXTS, *FALSE_TEXTS), "flag")
        .when(
            text.rlike(r"\A-?\d+\z"),
            F.when(F.length(text) == 13, "time").otherwise("integer"),
        )
        .when(
            text.startswith("{"),
            F.when(text.rlike(r'[^}]\s*,\s*"'), "wrapped_objects").otherwise(
                "wrapped_pairs"
            ),
        )
        .when(text.rlike(r"\A\d{4}-\d\d-\d\d"), "time")
        .when(text.rlike(r"\A-?\d+\.\d+\z"), "fraction")
        .when(text.contains(",") & ~text.contains(" "), "delimited")
        .otherwise("words")
    )


def extract_field_features(events: DataFrame) -> DataFrame:
    """Build ``traits`` (field name tokens and value formats) for each rule key and field with non-null values."""
    format_counts = (
        explode_field_texts(events, "rule_key")
        .filter(F.isnotnull("text"))
        .groupBy(
            "rule_key", "field", _classify_value_format(F.col("text")).alias("look")
        )
        .count()
    )
    share = F.col("count") / F.sum("count").over(
        Window.partitionBy("rule_key", "field")
    )
    format_features = [
        F.when(F.col("share") > threshold, F.concat("look", F.lit(f">{threshold}")))
        for threshold in _SHARE_THRESHOLDS
    ]
    return (
        format_counts.withColumn("share", share)
        .groupBy("rule_key", "field")
        .agg(
            F.array_compact(F.flatten(F.collect_list(F.array(*format_features)))).alias(
                "looks"
            )
        )
        .select(
            "rule_key",
            "field",
            F.concat("looks", F.split("field", "_")).alias("traits"),
        )
    )


def _label_fields(fields: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``known_tag`` label from each field's rule, and a ``held_out`` flag for rule keys in the test set."""
    known_tags = (
        mapping_catalog(rules)
        .filter((F.col("depth") == 0) & F.col("kind").isin(*CLASSES))
        .groupBy(F.col("event_name").alias("rule_key"), F.col("source").alias("field"))
        .agg(F.when(F.min("tag") == F.max("tag"), F.min("tag")).alias("known_tag"))
    )
    labelled = materialize(fields.join(known_tags, ["rule_key", "field"], "left"))
    # There is only one row per rule, so an unpartitioned window is safe.
    rule_keys = labelled.filter(F.isnotnull("known_tag")).select("rule_key").distinct()
    holdout_flags = rule_keys.withColumn(
        "held_out",
        F.row_number().over(Window.orderBy("rule_key")) % _HOLD_OUT_EVERY == 0,
    )
    return labelled.join(holdout_flags, "rule_key", "left").fillna(False, ["held_out"])


def suggest_tags(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Train a decision tree on the mapped fields, excluding the holdout set, and predict a tag for every field.

    All features are binary, so the tree does not depend on row order or partitioning.
    """
    tags = F.lit(list(CLASSES.values()))
    is_training = F.isnotnull("known_tag") & ~F.col("held_out")
    fields, training_count = materialize_with_metric(
        _label_fields(extract_field_features(events), rules), F.count_if(is_training)
    )
    if training_count:
        features_df = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=1024, binary=True
        ).transform(fields)
        training_df = features_df.filter(is_training).withColumn(
            "label", F.array_position(tags, F.col("known_tag")) - 1
        )
        model = DecisionTreeClassifier(
            maxDepth=14, minInstancesPerNode=3, impurity="entropy", seed=0
        ).fit(training_df)
        predictions = model.transform(features_df)
    else:
        predictions = fields.withColumn("prediction", F.lit(0))
    suggested_tag = F.get(tags, F.col("prediction").cast("int"))
    return predictions.select(
        "rule_key",
        "field",
        "known_tag",
        "held_out",
        suggested_tag.alias("suggested_tag"),
    )


def learn_field_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a tag for every field of every rule key. Every fifth rule is held out for evaluation."""
    tables = Tables(spark, data_dir)
    return suggest_tags(parse_named_events(tables.messages()), tables.current_rules())
