"""Lexicon-based, article-level sentiment scoring.

The rules for capitals, degree, negation, contrast and punctuation are those of Hutto and Gilbert,
"VADER: A Parsimonious Rule-based Model for Sentiment Analysis of Social Media Text" (ICWSM 2014).

Texts are exploded into tokens, joined to the word tables and summed per article. When the word
tables are small enough to broadcast, each task aggregates its articles map-side before the only
shuffle, which carries one narrow row per article.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.text import NON_SPACE, SPACE, article_text, count_ascii
from pressgauge.sources.schemas import NEGATIVE, NEUTRAL, POSITIVE
from pressgauge.vocabulary import BOOSTER, DAMPENER, NEGATOR, WORD_SALTS, Vocabulary

# Rule weights.
ALL_CAPS_INCREMENT = 0.733
BOOSTER_INCREMENT = 0.293
BOOSTER_SCALE_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION, MAX_EXCLAMATIONS = 0.292, 4
QUESTION, MANY_QUESTIONS = 0.18, 0.96
NORMALIZATION_ALPHA = 15
SENTIMENT_THRESHOLD = 0.2

# No rule produces more than ten decimal places, so fixed-point sums at this scale are exact. The
# result does not depend on row order, and values that cancel sum to exactly zero.
_FIXED_POINT_SCALE = 10**10

# A whitespace-delimited token of at least two characters, excluding leading/trailing punctuation.
_TOKEN_EDGE_CHAR = rf"[^{SPACE}\p{{Punct}}]"
_TOKEN_PATTERN = f"{_TOKEN_EDGE_CHAR}{NON_SPACE}*{_TOKEN_EDGE_CHAR}"

Scorer = Callable[[DataFrame, Vocabulary, Sequence[str]], DataFrame]


def tokens(text: Column | str) -> Column:
    """Tokenize text for lexicon lookup, preserving case."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def label(compound: Column, threshold: float = SENTIMENT_THRESHOLD) -> Column:
    """Classify a score as positive (> `threshold`), negative (< `-threshold`) or neutral."""
    return (
        F.when(compound > threshold, POSITIVE)
        .when(compound < -threshold, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def score(
    articles: DataFrame, vocabulary: Vocabulary, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return one row per article: its `keys`, a `compound` score from -1 to 1 and a `sentiment`.

    `keys` must uniquely identify an article and may include small pass-through columns.
    """
    vocabulary = vocabulary.for_joins()
    offsets = [-distance for distance in BOOSTER_SCALE_BY_DISTANCE]
    valence, kind = F.col("_value"), F.col("_kind")
    hits = find_lexicon_hits(articles, vocabulary.lexicon, keys, tokens, offsets)
    hits = hits.withColumn(
        "_value", boost_valence(valence, all_caps_boost(token_at_offset(0)))
    )
    for distance, scale in BOOSTER_SCALE_BY_DISTANCE.items():
        hits = join_word_table(
            hits,
            F.lower(token_at_offset(-distance)),
            vocabulary.modifiers,
            "kind",
            "_kind",
        )
        modified = F.when(kind == NEGATOR, valence * NEGATION_FACTOR).otherwise(
            boost_valence(valence, degree(kind) * scale)
        )
        hits = hits.withColumn("_value", modified).drop("_kind")
    return compute_compound_scores(hits, keys)


def find_lexicon_hits(
    articles: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str],
    tokenize: Callable[[Column], Column],
    offsets: Sequence[int],
) -> DataFrame:
    """Return one row per lexicon match, with its valence `_value` and "but" contrast `_weight`.

    Context tokens at `offsets` are added as columns, accessible with `token_at_offset`. Each
    article's first token is always kept, with a null valence if unmatched, so no article is lost.
    """
    text = F.col("_text")
    pos = F.col("_pos")
    but_pos = F.col("_but")
    tokenized = articles.select(*keys, article_text().alias("_text")).select(
        *keys,
        tokenize(text).alias("_tokens"),
        _punctuation_emphasis(text).alias("_emphasis"),
        F.lower(text).contains("but").alias("_may_turn"),
    )
    first_but = F.array_position(
        F.transform("_tokens", lambda token: F.lower(token)), "but"
    )
    tokenized = tokenized.withColumns(
        {
            "_but": F.when(F.col("_may_turn"), first_but - 1),
            "_mixed_case": ~F.forall("_tokens", in_capitals),
        }
    )
    exploded = tokenized.select(
        "*", F.posexplode_outer("_tokens").alias("_pos", _offset_column_name(0))
    )
    with_context = exploded.withColumns(
        {
            _offset_column_name(offset): F.get("_tokens", pos + offset)
            for offset in offsets
        }
    )

    hits = join_word_table(
        with_context.drop("_tokens"),
        F.lower(token_at_offset(0)),
        lexicon,
        "valence",
        "_value",
    )
    contrast_weight = (
        F.when(but_pos < 0, 1.0)
        .when(pos < but_pos, BEFORE_BUT)
        .when(pos > but_pos, AFTER_BUT)
    )
    return hits.filter(
        F.col("_value").isNotNull() | (F.coalesce(pos, F.lit(0)) == 0)
    ).withColumns(
        {
            "_value": F.col("_value").cast("double"),
            "_weight": contrast_weight.otherwise(1.0),
        }
    )


def compute_compound_scores(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum each article's weighted lexicon hits, add punctuation emphasis and normalize."""
    fixed_point = F.rint(
        F.coalesce("_value", F.lit(0.0)) * F.col("_weight") * _FIXED_POINT_SCALE
    ).cast("bigint")
    totals = hits.groupBy(*keys).agg(
        boost_valence(
            F.sum(fixed_point) / _FIXED_POINT_SCALE, F.max("_emphasis")
        ).alias("_total")
    )
    total = F.col("_total")
    compound = F.round(total / F.sqrt(total * total + NORMALIZATION_ALPHA), 4)
    scores = totals.select(*keys, compound.alias("compound"))
    return scores.withColumn("sentiment", label(F.col("compound")))


def join_word_table(
    df: DataFrame, word: Column, table: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Left join a word table on `word`, adding its `value_col` as `output_col` (null if unmatched).

    If the table replicates each word per `salt`, the join is salted to avoid skew on common words.
    """
    lookup = table.withColumnsRenamed(
        {"token": "_entry", "salt": "_salt", value_col: output_col}
    )
    condition = word == F.col("_entry")
    join_keys = ["_entry"]
    if "salt" in table.columns:
        condition &= F.pmod(F.hash(*df.columns), F.lit(WORD_SALTS)) == F.col("_salt")
        join_keys.append("_salt")
    return df.join(lookup.select(*join_keys, output_col), condition, "left").drop(
        *join_keys
    )


def token_at_offset(offset: int) -> Column:
    """Return the token at `offset` from a lexicon hit (0 is the hit), or null if out of bounds."""
    return F.col(_offset_column_name(offset))


def boost_valence(valence: Column, amount: Column) -> Column:
    """Add `amount` to the valence in the direction of its sign. Zero stays zero."""
    return valence + F.signum(valence) * amount


def degree(kind: Column) -> Column:
    """Return the intensity adjustment that a modifier of this kind applies to the next word."""
    return (
        F.when(kind == BOOSTER, BOOSTER_INCREMENT)
        .when(kind == DAMPENER, -BOOSTER_INCREMENT)
        .otherwise(0.0)
    )


def all_caps_boost(token: Column) -> Column:
    """Return the boost for an all-caps token, or zero if the whole text is in all caps."""
    return F.when(
        F.col("_mixed_case") & in_capitals(token), ALL_CAPS_INCREMENT
    ).otherwise(0.0)


def in_capitals(token: Column) -> Column:
    """Check whether a token has uppercase letters and no lowercase ones."""
    return (token != F.lower(token)) & (token == F.upper(token))


def _offset_column_name(offset: int) -> str:
    return f"_back_{-offset}" if offset < 0 else f"_ahead_{offset}"


def _punctuation_emphasis(text: Column) -> Column:
    questions = count_ascii(text, "?")
    question_emphasis = F.when(questions > 3, MANY_QUESTIONS).when(
        questions > 1, questions * QUESTION
    )
    exclamations = F.least(count_ascii(text, "!"), F.lit(MAX_EXCLAMATIONS))
    return exclamations * EXCLAMATION + question_emphasis.otherwise(0.0)
