"""Small synthetic corpora and reference helpers for computing expected results."""

from random import Random

import duckdb

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Texts that tokenizers and word splitters tend to disagree on.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's   WE'LL they'd've \n\n  indented\ttab \xa0no-break em　wide\x85next ",
    "ΟΔΟΣ Σίσυφος İstanbul ǅ ß ﬁ K é 가 1234 ½ ٣",
    "漢字かな 👩‍👩‍👧 \x00\x1c\x1f ﻿ ࢏\U00011de0x \U000e0001",
    "a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "a" * 3000 + "!" * 500 + "ab" * 700,
]


def generate_text(num_words, seed):
    """Generate a text of `num_words` synthetic words, deterministic for a given seed."""
    rng = Random(seed)
    syllables = "ta ri mo ne su ka lo vi pe du an or el is un ba".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_documents(spark, texts, source="site"):
    """Create a documents DataFrame from the texts, with IDs starting at 0."""
    return spark.createDataFrame(
        [(id_, text, source) for id_, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )


def reference_components(ids, edges):
    """Map each ID to the lowest ID in its connected component, using union-find on (a, b) edges."""
    parent = {id_: id_ for id_ in ids}

    def find_root(id_):
        while parent[id_] != id_:
            id_ = parent[id_]
        return id_

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {id_: find_root(id_) for id_ in parent}


def run_sql(query, data_dir):
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
