"""Sentiment scoring with the special cases of the widely used per-row scorer, for comparable labels.

In addition to the five rules in `sentiment`, this scorer handles emoticons, idioms, "kind of",
"never so", "least", "n't" contractions and all-caps boosters. It also preserves that scorer's
quirks: a lexicon word never modifies the next one, and a repeated token is always scored in the
context of its first occurrence. It uses the same explode, join and aggregate plan as `sentiment`.

Scores can match that scorer's only with its word tables, and have not been compared against it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.text import NON_SPACE, SPACE
from pressgauge.operators.sentiment import (
    BOOSTER_INCREMENT,
    BOOSTER_SCALE_BY_DISTANCE,
    NEGATION_FACTOR,
    compute_compound_scores,
    degree,
    find_lexicon_hits,
    join_word_table,
    token_at_offset,
    all_caps_boost,
)
from pressgauge.vocabulary import NEGATOR, Vocabulary

NEVER_SO_FACTOR_BY_DISTANCE = {2: 1.5, 3: 1.25}

_CONTEXT_OFFSETS = range(-3, 3)
# Candidate idiom spans as (first, last) offsets from the word, in order of precedence.
_IDIOM_SPANS = ((0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2))
_WORD_PATTERN = rf"[^{SPACE}\p{{Punct}}]{{2,}}+"
_START = f"(?<!{NON_SPACE})"
_END = f"(?!{NON_SPACE})"


def score_full_rules(
    articles: DataFrame, vocabulary: Vocabulary, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return one row per article: its `keys`, a `compound` score from -1 to 1 and a `sentiment`."""
    vocabulary, (idioms, hedges, marks) = (
        vocabulary.for_joins(),
        vocabulary.read_phrases(),
    )
    hits = find_lexicon_hits(
        articles, vocabulary.lexicon, keys, partial(_tokenize, marks), _CONTEXT_OFFSETS
    )

    valence = F.col("_value")
    hits = hits.withColumn(
        "_value",
        valence + _sign_multiplier(valence <= 0) * all_caps_boost(token_at_offset(0)),
    )
    for distance in BOOSTER_SCALE_BY_DISTANCE:
        word = F.lower(token_at_offset(-distance))
        hits = join_word_table(
            hits, word, vocabulary.lexicon, "valence", f"_valence_{distance}"
        )
        hits = join_word_table(hits, word, vocabulary.modifiers, "kind", "_kind")
        can_modify = word.isNotNull() & F.col(f"_valence_{distance}").isNull()
        modified = F.when(can_modify, _apply_modifier(valence, distance)).otherwise(
            valence
        )
        hits = hits.withColumn("_value", modified).drop("_kind")

    is_hedged = _bigram_at_offset(-3).isin([*hedges]) | _bigram_at_offset(-2).isin(
        [*hedges]
    )
    phrase_valence = F.coalesce(_idiom_valence(idioms), valence) - F.when(
        is_hedged, BOOSTER_INCREMENT
    ).otherwise(0.0)
    phrase_rules_apply = (
        valence.isNotNull()
        & token_at_offset(-3).isNotNull()
        & F.col("_valence_3").isNull()
    )
    hits = hits.withColumn(
        "_value", F.when(phrase_rules_apply, phrase_valence).otherwise(valence)
    )

    hits = join_word_table(
        hits, F.lower(token_at_offset(0)), vocabulary.modifiers, "kind", "_kind"
    )
    is_degree_modifier = (F.col("_kind") != NEGATOR) | (
        F.lower(_bigram_at_offset(0)) == "kind of"
    )
    final_valence = F.when(is_degree_modifier, 0.0).when(
        _is_negated_by_least(), valence * NEGATION_FACTOR
    )
    per_token = hits.groupBy(*keys, token_at_offset(0)).agg(
        F.min_by(final_valence.otherwise(valence), "_pos").alias("_value"),
        F.sum("_weight").alias("_weight"),
        F.max("_emphasis").alias("_emphasis"),
    )
    return compute_compound_scores(per_token, keys)


def _tokenize(marks: Sequence[str], text: Column) -> Column:
    """Tokenize text, stripping one leading or trailing mark from words; other tokens are unchanged."""
    mark_pattern = _regex_alternation(marks)
    token_pattern = (
        f"{_START}(?:(?=\\p{{Punct}})(?:{mark_pattern})(?={_WORD_PATTERN}{_END}))?"
        f"({_WORD_PATTERN}(?={_END}|(?:{mark_pattern}){_END})|{NON_SPACE}{{2,}}+)"
    )
    return F.regexp_extract_all(text, F.lit(token_pattern), 1)


def _regex_alternation(literals: Sequence[str]) -> str:
    return "|".join(map(re.escape, literals)) or "(?!)"


def _sign_multiplier(is_negative: Column) -> Column:
    return F.when(is_negative, -1.0).otherwise(1.0)


def _apply_modifier(valence: Column, distance: int) -> Column:
    """Adjust the valence for the token `distance` positions earlier, whose kind is in `_kind`."""
    token = token_at_offset(-distance)
    kind = F.col("_kind")
    boost = F.when(kind != NEGATOR, degree(kind) + all_caps_boost(token)).otherwise(0.0)
    boosted = (
        valence
        + _sign_multiplier(valence < 0) * boost * BOOSTER_SCALE_BY_DISTANCE[distance]
    )

    factor = F.when(
        (kind == NEGATOR) | F.lower(token).contains("n't"), NEGATION_FACTOR
    ).otherwise(1.0)
    if distance in NEVER_SO_FACTOR_BY_DISTANCE:
        is_emphatic = (token == "never") & token_at_offset(1 - distance).isin(
            "so", "this"
        )
        if distance == 3:
            is_emphatic |= token_at_offset(-1).isin("so", "this")
        factor = F.when(is_emphatic, NEVER_SO_FACTOR_BY_DISTANCE[distance]).otherwise(
            factor
        )
    return boosted * factor


def _bigram_at_offset(offset: int) -> Column:
    """Return the bigram that starts at `offset`."""
    return F.concat(token_at_offset(offset), F.lit(" "), token_at_offset(offset + 1))


def _idiom_valence(idioms: Mapping[str, float]) -> Column:
    """Return the valence of the idiom that contains or precedes the word, or null if none does."""
    context_tokens = [token_at_offset(offset) for offset in _CONTEXT_OFFSETS]
    idiom_map = F.map_from_arrays(F.lit(list(idioms)), F.lit(list(idioms.values())))
    idiom_map = idiom_map.cast("map<string, double>")

    def lookup_valence(span: Column) -> Column:
        phrase = F.slice(
            F.array(*context_tokens),
            span[0] - _CONTEXT_OFFSETS[0] + 1,
            span[1] - span[0] + 1,
        )
        return F.try_element_at(
            idiom_map, F.array_join(phrase, " ", null_replacement="")
        )

    valences = F.transform(F.lit([list(span) for span in _IDIOM_SPANS]), lookup_valence)
    context_has_idiom = F.concat_ws(" ", *context_tokens).rlike(
        _regex_alternation([*idioms])
    )
    return F.when(context_has_idiom, F.get(F.array_compact(valences), 0))


def _is_negated_by_least() -> Column:
    """Check whether the word follows a negating "least", excluding "at least" and "very least"."""
    is_exempt = F.coalesce(
        F.lower(token_at_offset(-2)).isin("at", "very"), F.lit(False)
    )
    return (
        (F.lower(token_at_offset(-1)) == "least")
        & F.col("_valence_1").isNull()
        & ~is_exempt
    )
