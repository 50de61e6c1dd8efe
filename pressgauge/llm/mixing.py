"""Mix sources to target weights by upsampling and downsampling their documents.

`compute_doc_sizes` computes document sizes, `plan_mix` turns per-source totals into sampling rates,
and `apply_mix` emits each document floor(rate) times, plus once more if a hash of its id is below
the fractional part of the rate. Texts are not shuffled; only narrow rows are aggregated.

In every step, null is treated as a separate source and a null or empty text has size 0. Duplicate
rows are all counted, and rows with the same `doc_id`, including null, get the same random draw.
Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import stage
from pressgauge.llm.frames import uniform_hash
from pressgauge.operators.ordering import with_row_numbers
from pressgauge.operators.skew import join_lookup_table, unique_column_name

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightsFn = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightsFn:
    """Return a function that assigns weights by source name, using `default` if unlisted."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(default)))

    return add_weights


def cyclic_weights(*weights: float) -> WeightsFn:
    """Return a function that assigns weights round-robin in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        sortable = sources.withColumn("is_null", F.isnull("source"))
        numbered = with_row_numbers(sortable, ["is_null", "source"], "place")
        weight = F.lit([float(w) for w in weights])[
            ((F.col("place") - 1) % len(weights)).cast("int")
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


def compute_doc_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return (doc_id, source, size) for each document.

    `size` defaults to the number of words, split on ASCII whitespace.
    """
    if size is None:
        size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return stage(
        docs.select(
            "doc_id", "source", F.nvl(size.cast("long"), F.lit(0)).alias("size")
        )
    )


def plan_mix(
    sizes: DataFrame,
    weights_fn: WeightsFn,
    total: float,
    max_rate: float,
    seeds: range = range(32),
) -> DataFrame:
    """Return `n_rows`, `source_size`, `weight`, `target`, `rate` and sampling `seed` per source.

    A budget of `total` times the sum of all sizes is split across sources by weight. Each target is
    capped at `max_rate` times its source's size, and the excess is redistributed to the other
    sources by weight. A source with size 0 or weight 0 has rate 0.

    Sampling variance can leave a small source far from its target, so each source uses the seed in
    `seeds` that minimizes its error. Ties go to the lowest seed.
    """
    aggregations = [F.count("*").alias("n_rows"), F.sum("size").alias("source_size")]
    sources = stage(weights_fn(stage(sizes.groupBy("source").agg(*aggregations))))
    max_target = F.col("source_size") * float(max_rate)
    target = F.least(
        F.col("weight") * _solve_size_per_weight(sources, total, max_target), max_target
    )
    rate = F.nvl(F.try_divide(target, "source_size"), F.lit(0.0))
    rates = sources.withColumns({"target": target, "rate": rate})

    sizes_with_rates = join_lookup_table(
        sizes, F.col("source"), rates, "plan", spread=F.col("doc_id")
    )
    trials = sizes_with_rates.withColumn("seed", F.explode(F.lit(list(seeds))))
    sampled_size = F.sum(F.col("size") * _num_copies(F.col("plan.rate"), F.col("seed")))
    seed_errors = trials.groupBy("source", "seed").agg(
        F.abs(sampled_size - F.max("plan.target")).alias("miss")
    )
    best_seeds = (
        seed_errors.groupBy("source")
        .agg(F.min(F.struct("miss", "seed")).seed)
        .toDF("of", "seed")
    )
    return stage(
        rates.join(best_seeds, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    )


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add or replace the columns `copies` (times to emit the row), `source_size` and `target`.

    Documents whose source is missing from the plan get 0 copies.
    """
    joined, plan_col = _join_plan(docs, plan)
    source_plan = F.col(plan_col)
    new_columns = {"source_size": source_plan.source_size, "target": source_plan.target}
    return joined.withColumns(
        new_columns | {"copies": _num_copies(source_plan.rate, source_plan.seed)}
    ).drop(plan_col)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of `docs`, with all its columns, as many times as `with_copies` specifies."""
    joined, plan_col = _join_plan(docs, plan)
    copies = _num_copies(F.col(plan_col).rate, F.col(plan_col).seed).cast("int")
    return joined.withColumn(
        plan_col, F.explode(F.array_repeat(F.lit(0), copies))
    ).drop(plan_col)


def _join_plan(docs: DataFrame, plan: DataFrame) -> tuple[DataFrame, str]:
    plan_col = unique_column_name(docs, "plan")
    return (
        join_lookup_table(
            docs, F.col("source"), plan, plan_col, spread=F.col("doc_id")
        ),
        plan_col,
    )


def _num_copies(rate: Column, seed: Column) -> Column:
    has_extra_copy = uniform_hash(seed, "doc_id") < rate - F.floor(rate)
    return F.nvl(F.floor(rate) + has_extra_copy.cast("long"), F.lit(0))


def _solve_size_per_weight(
    sources: DataFrame, total: float, max_target: Column
) -> float:
    """Return the target size per unit of weight after redistributing the excess of capped sources.

    Uses water-filling: each iteration can only raise the value and so cap more sources, and the
    loop ends when no new source is capped.
    """
    size_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * size_per_weight >= max_target
        remaining_budget = F.sum("source_size") * total - F.sum(
            F.when(is_capped, max_target).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        (next_estimate,) = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_estimate is None or next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate
