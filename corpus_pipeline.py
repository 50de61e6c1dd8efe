"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All
stages except the last preserve the columns of `docs`, regardless of their names. Empty input yields
empty output. Every stage accepts null, empty and very long texts, as well as rows with a null id or
source; see the operators in `pressgauge.llm` for how each case is handled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.execution import stage_with_cleanup
from pressgauge.llm import copied_pages, minhash_dedup, mixing, packing, queries
from pressgauge.llm.toxicity import toxicity_score

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.3, using a model fit on `labels` and `docs`."""
    _configure_arrow_batch_size(spark)
    model = queries.fit_toxicity_model(docs, queries.read(spark, sf_dir, "labels"))
    return docs.filter(toxicity_score(model) < queries.TOXICITY_THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in over 0.1% of a source's documents, and update `n_chars`.

    Exact and near duplicates that would lose most of their text are left intact, so that the next
    stage can keep one of them. Any other document is dropped only if it ends up blank.
    """
    cleaned_df = copied_pages.drop_boilerplate_except_duplicates(docs, F.col("source"))
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.nvl(F.length("text").cast("long"), "n_chars")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents sharing 80% of their five-word shingles."""
    _configure_arrow_batch_size(spark)
    return minhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document up to twice with its id."""
    return mixing.apply_mix(
        docs, queries.build_mix_plan(mixing.compute_doc_sizes(docs))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its sequence position and token ids."""
    _configure_arrow_batch_size(spark)
    return packing.explode_pieces(queries.build_training_sequences(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_with_cleanup(partial(stage_fn, spark, docs, sf_dir))
    return docs


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    Executors and their workers retain the buffers of their largest batch through all later stages.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "2m")
