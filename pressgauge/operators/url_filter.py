"""A blocked Bloom filter of URLs, stored as a table so it scales beyond one machine's memory.

Each URL sets a few bits of one 64-bit word, so building the filter is an aggregation and probing
it is an equi-join on the word index. Pass `key` to use a column other than the URL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.operators.skew import hot_keys, salted_join

# At up to 16 bytes per row, five URLs per word cost 3.2 bytes each and give a false positive
# rate of about 0.8%. The smallest filter takes half a megabyte.
URLS_PER_WORD = 5
BITS_PER_URL = 5
MIN_WORDS = 1 << 15
MAX_BROADCAST_WORDS = 4_000_000


def build_bloom_filter(df: DataFrame, capacity: int, key: str = "url") -> DataFrame:
    """Build a Bloom filter (word, bits, words) of the URLs in `df`, sized for `capacity` URLs."""
    num_words = max(MIN_WORDS, capacity // URLS_PER_WORD)
    return (
        df.filter(F.isnotnull(key))
        .groupBy(_word(key, num_words).alias("word"))
        .agg(F.bit_or(_bits(key)).alias("bits"))
        .withColumn("words", F.lit(num_words).cast("bigint"))
    )


def probe_bloom_filter(
    articles: DataFrame, url_filter: DataFrame, key: str = "url"
) -> DataFrame:
    """Add `maybe_stored`, which is false only for URLs that are definitely not in the filter.

    Filters of up to `MAX_BROADCAST_WORDS` words are broadcast. Larger ones salt hot join keys.
    """
    first_row = url_filter.select("words").first()
    num_words = first_row["words"] if first_row else MIN_WORDS
    filter_words = url_filter.select(
        F.col("word").alias("_word"), F.col("bits").alias("_bits")
    )
    probes = articles.withColumn(
        "_word", F.when(F.isnotnull(key), _word(key, num_words))
    )
    if num_words <= MAX_BROADCAST_WORDS:
        joined = probes.join(F.broadcast(filter_words), "_word", "left")
    else:
        skewed_keys = hot_keys(
            probes.groupBy("_word").agg(F.count("*").alias("n_rows"))
        )
        joined = salted_join(
            probes,
            filter_words,
            "_word",
            skewed_keys,
            F.struct(*articles.columns),
            "left",
        )
    all_bits_set = F.col("_bits").bitwiseAND(_bits(key)).eqNullSafe(_bits(key))
    return joined.select(*articles.columns, all_bits_set.alias("maybe_stored"))


def _word(key: str, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words))


def _bits(key: str) -> Column:
    # A shift uses only the low six bits of its distance, so each 6-bit slice selects one of 64 bits.
    key_hash = F.xxhash64(F.xxhash64(key))
    one = F.lit(1).cast("bigint")
    positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_URL)
    ]
    masks = [F.call_function("shiftleft", one, position) for position in positions]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
