"""Sum word vectors per document, for a vocabulary of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_NUMBERS = 1 << 22


def sum_word_vectors(
    documents: DataFrame,
    words: Column,
    keys: Sequence[str],
    vectors: DataFrame,
    dim: int,
    size: int,
) -> DataFrame:
    """Return each document's `keys` and the element-wise `sums` of the vectors of its `words`.

    `vectors` has `size` rows, each with a `word`, its document frequency (`articles`) and a
    `vector` of `dim` integers. The sums are null if no word has a vector.

    The most frequent words are broadcast, up to `MAX_BROADCAST_NUMBERS` values, and summed
    map-side. Only rarer words go through a shuffle join, which avoids skew from hot keys.
    """
    max_rows = max(MAX_BROADCAST_NUMBERS // (dim + 1), 1)
    hashed = vectors.select(F.xxhash64("word").alias("_word"), "vector", "articles")
    frequent = (
        hashed
        if size <= max_rows
        else hashed.orderBy(F.desc("articles"), "_word").limit(max_rows)
    )
    tokens = documents.select(*keys, F.explode_outer(words).alias("_word"))
    tokens = tokens.withColumn("_word", F.xxhash64("_word"))
    tokens = tokens.join(F.broadcast(frequent.drop("articles")), "_word", "left")

    def sum_elementwise(vector: Column) -> Column:
        sums = [F.sum(F.get(vector, i)) for i in range(dim)]
        return F.array(*sums).cast("array<bigint>").alias("sums")

    if size <= max_rows:
        return tokens.groupBy(*keys).agg(sum_elementwise(F.col("vector")))
    # Pre-aggregate each document's frequent words into one row, with a key that matches no word.
    join_key = F.when(F.isnull("vector"), F.col("_word")).otherwise(
        F.xxhash64(F.lit(0), *keys)
    )
    partial_sums = tokens.groupBy(*keys, join_key.alias("_word")).agg(
        sum_elementwise(F.col("vector"))
    )
    joined = partial_sums.join(hashed.drop("articles"), "_word", "left")
    return joined.groupBy(*keys).agg(sum_elementwise(F.coalesce("vector", "sums")))
