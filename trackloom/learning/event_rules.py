"""Classify events by their field names to suggest rules for unnamed and misnamed events."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.conventions import NAME_FIELD
from trackloom.functions.json_values import members_of
from trackloom.operators.events import events_of
from trackloom.operators.joins import Lookup
from trackloom.session import new_temp_path, materialize_with_metric
from trackloom.sources.outputs import store
from trackloom.sources.tables import Tables

TRAINING_END = datetime(2025, 3, 22, tzinfo=timezone.utc)

# Feature hashing fixes the number of weights per rule, regardless of the number of distinct field names.
_NUM_FEATURES = 4096


def _classify(training_df: DataFrame, field_sets: DataFrame) -> DataFrame:
    """Fit on ``training_df``, weighted by ``count``, and predict a rule key and its probability for each field set."""
    hashing_tf = HashingTF(
        inputCol="fields", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    stages = [
        StringIndexer(
            inputCol="example_key", outputCol="label", stringOrderType="alphabetAsc"
        ),
        hashing_tf,
        NaiveBayes(
            modelType="bernoulli", smoothing=1 / _NUM_FEATURES, weightCol="count"
        ),
    ]
    indexer, _, model = Pipeline(stages=stages).fit(training_df).stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="suggested_key", labels=indexer.labels
    )
    return label_decoder.transform(
        model.transform(hashing_tf.transform(field_sets))
    ).select(
        "fields",
        "suggested_key",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def suggest_rule_keys(
    events: DataFrame, rules: DataFrame, training_end: datetime
) -> DataFrame:
    """Train on events that have a rule and arrived before ``training_end``, and predict a rule key for the rest.

    The model is Bernoulli naive Bayes over field presence. Training and prediction run on the distinct field sets,
    whose cardinality stays low as event volume grows.
    """
    labels = (
        rules.filter(F.isnotnull("ta_format"))
        .select("event_name", "event_name")
        .toDF("rule_key", "known_key")
    )
    labelled = Lookup(labels).join(events, ["rule_key"], "left")
    field_sets = labelled.select(
        "message_id",
        "known_key",
        F.when(F.col("arrived_at") < training_end, F.col("known_key")).alias(
            "example_key"
        ),
        F.array_remove(F.map_keys(members_of(F.col("document"))), NAME_FIELD).alias(
            "fields"
        ),
    )
    staged_df = store(field_sets, new_temp_path(events.sparkSession, "field-sets"))
    is_training = F.isnotnull("example_key")
    counts, training_count = materialize_with_metric(
        staged_df.groupBy("example_key", "fields").count(), F.count("example_key")
    )
    scoring_df = staged_df.filter(~is_training)
    if not training_count:
        return scoring_df.selectExpr(
            "message_id",
            "known_key",
            "CAST(NULL AS STRING) AS suggested_key",
            "0D AS confidence",
        )
    suggestions = Lookup(
        _classify(counts.filter(is_training), counts.filter(~is_training))
    )
    return suggestions.join(scoring_df, ["fields"], "left").select(
        "message_id", "known_key", "suggested_key", "confidence"
    )


def learn_event_rules(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Suggest a rule for every event outside the training set. Compare with ``known_key`` to measure accuracy."""
    tables = Tables(spark, data_dir)
    return suggest_rule_keys(
        events_of(tables.messages()), tables.current_rules(), training_end
    )
