"""Queries that run each operator with production parameters, as functions of `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.execution import broadcast_if_small
from pressgauge.llm import line_dedup, mixing, packing, top_k
from pressgauge.llm.embedding_dedup import with_duplicate_clusters
from pressgauge.llm.html_extraction import (
    auto_label_pages,
    train_extractor,
    with_main_text,
)
from pressgauge.llm.license_templates import BASE_PHRASES, NOTICES
from pressgauge.llm.licenses import scan_licenses
from pressgauge.llm.minhash_dedup import find_near_duplicate_clusters
from pressgauge.llm.signatures import MinHash
from pressgauge.llm.token_counts import with_token_counts
from pressgauge.llm.tokenizer_files import get_tokenizer_path
from pressgauge.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `embeddings` or `pages`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack the documents into sequences of 2048 BPE tokens."""
    config = packing.HarmonicPackingConfig(capacity=SEQUENCE_TOKENS)
    return packing.pack(
        docs, get_tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT_ID, config
    )


def build_mix_plan(sizes: DataFrame) -> DataFrame:
    """Plan a mix of 150% of all words, with cyclic source weights 3, 1, 2 and at most 2x upsampling."""
    return mixing.plan_mix(sizes, mixing.cyclic_weights(3, 1, 2), total=1.5, max_rate=2)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% split whose labels are held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a positive-unlabelled model: toxic documents are positives, all documents unlabelled.

    Held-out and null labels are ignored. Labels of 0 are used only to estimate the class prior.
    """
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", (F.col("toxic") == 1).alias("is_toxic")
    )
    (prior,) = train_labels.agg(F.avg(F.col("is_toxic").cast("double"))).first()
    positive_ids = broadcast_if_small(train_labels.filter("is_toxic").select("doc_id"))
    return train_toxicity(docs.join(positive_ids, "doc_id", "semi"), docs, prior or 0.0)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the training sequences."""
    pieces = packing.explode_pieces(
        build_training_sequences(read(spark, data_dir, "documents"))
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    sizes = mixing.compute_doc_sizes(read(spark, data_dir, "documents"))
    sampled_size = (F.col("size") * F.col("copies")).alias("taken")
    mixed = mixing.with_copies(sizes, build_mix_plan(sizes))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the positions at which the three base phrases match."""
    scanned = scan_licenses(
        read(spark, data_dir, "documents"), [*BASE_PHRASES, *NOTICES]
    )
    all_matches = F.col("licenses")
    base_matches = F.filter(
        all_matches, lambda match: match.template < len(BASE_PHRASES)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.start).alias("first_word"),
        F.array_max(base_matches.start).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        F.nvl(F.array_max(all_matches.score), F.lit(0.0)).alias("score"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 0.1% of the documents from the same source."""
    cleaned = line_dedup.drop_boilerplate(
        read(spark, data_dir, "documents"), F.col("source")
    )
    return cleaned.select("doc_id", "source", "text", "lines_dropped")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    docs = read(spark, data_dir, "documents")
    return with_token_counts(docs, get_tokenizer_path("word_bpe_49k.json")).select(
        "doc_id",
        F.nvl(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and cluster within its label, at cosine similarity >= 0.93."""
    clustered = with_duplicate_clusters(
        read(spark, data_dir, "embeddings"), 0.93, within="label"
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at word-bigram Jaccard similarity >= 80%."""
    return find_near_duplicate_clusters(
        read(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every twentieth vector by quantized inner product."""
    vector = top_k.quantize(F.col("embedding"), 64).alias("vector")
    vectors = read(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(F.col("vec_id") % 20 == 0).toDF("query_id", "vector")
    return top_k.search(top_k.build_index(vectors), queries, k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = read(spark, data_dir, "documents")
    score = toxicity_score(fit_toxicity_model(docs, read(spark, data_dir, "labels")))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, excluding menus, adverts and comments."""
    pages = read(spark, data_dir, "pages")
    extracted = with_main_text(pages, train_extractor(auto_label_pages(pages)))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)
