"""Line deduplication that preserves heavily duplicated texts, so near-dedup can keep one of each.

If a site repeats a text often enough, all of its lines count as boilerplate. Removing them would
empty the exact duplicates and reduce near-duplicates to their edited lines. Runs entirely in the JVM.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import stage
from pressgauge.functions.binding import let
from pressgauge.llm.line_dedup import drop_boilerplate
from pressgauge.llm.signatures import MinHash
from pressgauge.operators.skew import join_lookup_table, unique_column_name

NUM_KEY_LINES = 3


def drop_boilerplate_except_duplicates(
    docs: DataFrame, host: Column, method: MinHash = MinHash()
) -> DataFrame:
    """Remove boilerplate lines, leaving exact and near-duplicate documents unchanged.

    Other documents are dropped if the removal leaves them blank. Null and empty texts and other
    columns pass through.
    """
    original_col, dropped_col, duplicate_col = (
        unique_column_name(docs, name) for name in ("original", "dropped", "copy")
    )
    cleaned = drop_boilerplate(
        docs.withColumn(original_col, F.col("text")), host, count_as=dropped_col
    )
    modified_docs = cleaned.filter(F.col(dropped_col) > 0).select(
        "doc_id", original_col, "text"
    )
    duplicates = stage(
        _find_duplicated_texts(modified_docs.toDF("doc_id", "original", "text"), method)
    )
    flagged = join_lookup_table(
        cleaned,
        F.xxhash64(original_col),
        duplicates,
        duplicate_col,
        spread=F.col("doc_id"),
    )
    text = F.when(F.isnotnull(duplicate_col), F.col(original_col)).otherwise(
        F.col("text")
    )
    result = flagged.withColumn("text", text).filter(
        (F.col(dropped_col) == 0) | F.col("text").rlike(r"\S")
    )
    return result.drop(original_col, dropped_col, duplicate_col)


def _find_duplicated_texts(modified_docs: DataFrame, method: MinHash) -> DataFrame:
    """Return (digest, n_rows) for `original` texts that lost lines because they are duplicated.

    The blocking keys are the hashes of the full text and of its longest removed lines. For each
    key, the document with the lowest retained ratio is the reference (`model`), provided it lost
    most of its text. The reference and the documents that meet the similarity threshold of `method`
    are duplicates if there are at least two of them in total.
    """
    digest = F.xxhash64("original")
    length_ratio = F.try_divide(F.length("text"), F.length("original"))
    retained_ratio = (
        F.when(F.col("text").rlike(r"\S"), length_ratio).otherwise(0).alias("left")
    )
    removed_lines = F.array_except(F.split("original", "\n"), F.split("text", "\n"))
    lengths_and_keys = F.transform(
        removed_lines,
        lambda line: F.struct(F.length(line), F.xxhash64(line).alias("key")),
    )
    longest_line_keys = F.slice(
        F.sort_array(lengths_and_keys, asc=False).key, 1, NUM_KEY_LINES
    )
    blocking_keys = F.array_union(longest_line_keys, F.array(digest)).alias("keys")
    keyed = stage(
        modified_docs.select("doc_id", "original", retained_ratio, blocking_keys)
    ).withColumn("key", F.explode("keys"))

    reference = F.min(
        F.when(F.col("left") < 0.5, F.struct("left", "original"))
    ).original
    references = keyed.groupBy("key").agg(
        F.count("*").alias("n_rows"), reference.alias("text")
    )
    references = stage(references.filter("n_rows > 1 AND text IS NOT NULL"))
    candidates = join_lookup_table(
        keyed, F.col("key"), references, "model", spread=F.col("doc_id")
    )
    matches = candidates.filter(
        _is_similar(F.col("original"), F.col("model.text"), method)
    )
    pair = F.array(digest, F.xxhash64("model.text")).alias("pair")
    pairs = (
        matches.groupBy("key", pair).count().filter("count > 1 OR pair[0] <> pair[1]")
    )
    digests = pairs.select(F.explode("pair").alias("digest"), "count")
    return digests.groupBy("digest").agg(F.max("count").alias("n_rows"))


def _is_similar(text: Column, reference: Column, method: MinHash) -> Column:
    """Check Jaccard similarity, shingling only texts whose lengths are within a factor of two."""

    def meets_jaccard_threshold(a: Column, b: Column) -> Column:
        return 100 * F.size(F.array_intersect(a, b)) >= method.percent * F.size(
            F.array_union(a, b)
        )

    text_shingles, reference_shingles = (
        _hash_shingles(col, method.shingle_words) for col in (text, reference)
    )
    is_match = let(
        text_shingles,
        lambda a: let(reference_shingles, lambda b: meets_jaccard_threshold(a, b)),
    )
    has_similar_length = F.length(text).between(
        F.length(reference) / 2, F.length(reference) * 2.0
    )
    return (
        F.when(text == reference, True)
        .when(has_similar_length, is_match)
        .otherwise(False)
    )


def _hash_shingles(text: Column, shingle_size: int) -> Column:
    def hash_ngrams(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_size + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, shingle_size))
        )

    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return let(F.regexp_extract_all(lowercased, F.lit(r"\S+"), 0), hash_ngrams)
