"""Mix sources according to target weights, with exact token counts.

Each source's documents are ordered by a hash of their ids and assigned token offsets by a distributed prefix sum.
The source's budget covers a number of full epochs plus one partial epoch, and the document at the budget boundary
is truncated. Sorting by both source and hash avoids skew: a source that makes up most of the corpus is spread
across most of the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.llm.corpus import (
    quoted_columns,
    first_words,
    deduplicate_by_id,
    or_empty,
    unique_column_name,
    replace_text,
    word_count,
)
from trackloom.llm.prefix_sums import with_prefix_sums
from trackloom.operators.joins import Lookup
from trackloom.session import materialize, materialize_with_metric


def _source_key() -> Column:
    """Return a null-safe join key for the source that sorts by code point, nulls last."""
    return F.struct(
        F.isnull("source").alias("missing"), or_empty("source").alias("name")
    ).alias("source_key")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = materialize(docs.select("source").distinct().withColumn("one", F.lit(1)))
    cycle_index = (F.col("rank") % len(cycle)).cast("int")
    weight = F.array(*(F.lit(float(value)) for value in cycle))[cycle_index]
    ranked = with_prefix_sums(sources, [F.asc_nulls_last("source")], {"rank": "one"})
    return ranked.select("source", weight.alias("weight"))


def _solve_tokens_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the tokens per unit of weight at which the allocations, each capped at ``capacity``, sum to the budget.

    Sources saturate in order of capacity per weight. Treating each prefix of that order as saturated gives a
    candidate rate for the remaining sources, and the solution is the maximum of those rates.
    """
    weighted_sources, total_weight = materialize_with_metric(
        sources.filter(F.col("weight") > 0), F.sum("weight")
    )
    order_by = [F.col("capacity") / F.col("weight"), "source_key"]
    cumulative = with_prefix_sums(
        weighted_sources,
        order_by,
        {"full_capacity": "capacity", "full_weight": "weight"},
    )
    remaining_weight = F.greatest(F.lit(total_weight) - F.col("full_weight"), "weight")
    return (
        cumulative.select(
            F.max((budget - F.col("full_capacity")) / remaining_weight)
        ).first()[0]
        or 0.0
    )


def _allocate_source_budgets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    """Return each source's size, start offset, target and budget (the target rounded to whole tokens)."""
    weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources, corpus_size = materialize_with_metric(
        source_sizes.join(weights, "source_key", "left").withColumns(
            {
                "weight": F.greatest("weight", F.lit(0.0)),
                "capacity": F.col("source_size") * float(max_epochs),
            }
        ),
        F.sum("source_size"),
    )
    tokens_per_weight = _solve_tokens_per_weight(
        sources, float(corpus_size or 0) if budget is None else float(budget)
    )
    target = F.least("capacity", F.col("weight") * tokens_per_weight)
    return with_prefix_sums(
        sources, ["source_key"], {"source_start": "source_size"}
    ).select(
        "source_key",
        "source_size",
        "source_start",
        target.alias("target"),
        F.floor(F.least("capacity", target + 0.5)).alias("budget"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Plan how many tokens to sample per document: ``(doc_id, size, source_size, target, taken, source)``.

    ``weights`` has the columns ``source`` and ``weight``. ``budget``, which defaults to the corpus token count, is
    split across sources by weight. Each target is capped at ``max_epochs`` times the source's size, and the excess
    is redistributed by weight among the other sources. ``size`` is a document's token count and defaults to its word
    count. ``taken`` includes repeats and sums per source to ``target`` rounded to a whole token. The plan is
    deterministic for a given ``seed``, regardless of input partitioning.

    A null text or size counts as 0, and such documents are not sampled. A null source is treated as its own source.
    Sources without a positive weight contribute nothing, and a source listed more than once uses its maximum weight.
    Null and duplicate ids are handled by :func:`~trackloom.llm.corpus.deduplicate_by_id`. Other columns are ignored,
    and empty input returns an empty plan.
    """
    if max_epochs <= 0 or (budget is not None and budget < 0):
        raise ValueError(
            "max_epochs must be positive and the budget must not be negative"
        )
    size = (
        word_count(or_empty("text"))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    doc_sizes = materialize(
        deduplicate_by_id(docs).select("doc_id", _source_key(), size.alias("size"))
    )
    budgets = Lookup(_allocate_source_budgets(doc_sizes, weights, budget, max_epochs))
    order_by = ["source_key", F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    offsets = budgets.join(
        with_prefix_sums(doc_sizes, order_by, {"start": "size"}),
        ["source_key"],
        salt_by="doc_id",
    )

    epochs = F.expr("budget div greatest(source_size, 1)")
    remaining_budget = (
        F.col("budget")
        - epochs * F.col("source_size")
        - (F.col("start") - F.col("source_start"))
    )
    return offsets.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (
            epochs * F.col("size")
            + F.least("size", F.greatest(remaining_budget, F.lit(0)))
        ).alias("taken"),
        F.when(~F.col("source_key.missing"), F.col("source_key.name")).alias("source"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Sample ``docs`` according to :func:`plan_mix`, using word counts as sizes and preserving all columns.

    Each document appears once per time it is sampled, always with its original id; unsampled documents are dropped.
    In each source, the copy at the budget boundary is truncated after the last word that fits.
    """
    docs = deduplicate_by_id(docs)
    plan = plan_mix(
        docs, weights, budget=budget, max_epochs=max_epochs, seed=seed
    ).filter(F.col("taken") > 0)
    limit_col = unique_column_name(docs, "cut_after")
    remaining_words = F.sequence("taken", F.lit(1), -F.col("size"))
    word_limits = F.transform(
        remaining_words, lambda remaining: F.when(remaining < F.col("size"), remaining)
    )
    copies = docs.join(
        plan.select("doc_id", F.explode(word_limits).alias(limit_col)), "doc_id"
    )
    text = F.when(F.isnull(limit_col), F.col("text")).otherwise(
        first_words(F.col("text"), F.col(limit_col))
    )
    return replace_text(copies, text).select(*quoted_columns(docs))
