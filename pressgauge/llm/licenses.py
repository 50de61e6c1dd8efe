"""Licence notice detection using a positional inverted index of rare words.

The first pass computes the document frequency of each template word. Each template is then indexed
by its anchor, the key phrase word with the highest inverse document frequency (IDF), together with
its postings: its rarest words and their offsets from the anchor. The second pass finds each anchor
in a text, checks the postings against the text at those offsets and verifies the key phrases. The
choice of anchor never causes a false negative, since every match must contain its anchor.

Both passes run in the JVM, and only template word counts are shuffled. They search the raw text;
only texts that contain an anchor are lowercased and tokenized.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.binding import let
from pressgauge.llm.license_templates import TEMPLATES, Template
from pressgauge.operators.skew import unique_column_name

# A word is a run of ASCII letters, digits and non-ASCII characters.
_BREAKS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD = f"[^{_BREAKS}]+"

_INDEX = """map<string, array<struct<
    template: int, label: string, anchor: int, weight: double,
    postings: array<struct<word: string, shift: int, weight: double>>,
    phrases: array<struct<slack: int, words: array<struct<word: string, shift: int>>>>
>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    n_rare_words: int = 12,
    slack: int = 3,
    min_score: float = 0.6,
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of all template matches in the full `text`.

    Each match is a struct of `template` (index into `templates`), `label`, `start` (zero-based word
    offset) and `score`: the IDF-weighted fraction of the template's `n_rare_words` rarest words that
    occur within `slack` words of their expected position. A match must reach `min_score` and contain
    all key phrases. Overlapping and tied matches are all returned.

    A null or empty text has no words and no matches. Rows are processed independently, so duplicates
    are preserved and empty input gives empty output. Other columns pass through unless they share a
    name with an added column.
    """
    idf = compute_idf(docs, sorted({w for t in templates for w in _tokenize(t.text)}))
    entries_by_anchor: dict[str, list[dict]] = {}
    for template_id, template in enumerate(templates):
        anchor, entry = _build_index_entry(template, idf, n_rare_words, slack)
        entries_by_anchor.setdefault(anchor, []).append(
            entry | {"template": template_id}
        )
    index = F.from_json(F.lit(json.dumps(entries_by_anchor)), _INDEX)

    def scan_words(words: Column) -> Column:
        def match_templates_at(pos: Column) -> Column:
            return F.transform(
                index[words[pos]], lambda entry: _place(words, pos, entry, slack)
            )

        anchor_positions = F.transform(
            words, lambda word, pos: F.when(word.isin(list(entries_by_anchor)), pos)
        )
        candidates = F.flatten(
            F.transform(F.array_compact(anchor_positions), match_templates_at)
        )
        matches = F.filter(candidates, lambda candidate: candidate.score >= min_score)
        return F.struct(
            F.size(words).cast("long").alias("n_words"), matches.alias("licenses")
        )

    n_words = F.regexp_count(_text(), F.lit(WORD)).cast("long")
    no_match_result = F.struct(n_words.alias("n_words"), F.array().alias("licenses"))
    has_anchor = _text().rlike(_build_word_pattern(entries_by_anchor))
    result_col = unique_column_name(docs, "found")
    scanned = docs.withColumn(
        result_col,
        F.when(has_anchor, let(_words(), scan_words)).otherwise(no_match_result),
    )
    return scanned.withColumns(
        {c: F.col(result_col)[c] for c in ("n_words", "licenses")}
    ).drop(result_col)


def compute_idf(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each vocabulary word over all documents."""
    raw_terms = F.array_distinct(
        F.regexp_extract_all(_text(), F.lit(_build_word_pattern(vocabulary)), 1)
    )
    terms = F.array_distinct(F.transform(raw_terms, _ascii_lower))
    # Append an empty string to every document as a sentinel, so its count is the document count.
    doc_terms = docs.select(F.explode(F.array_append(terms, "")).alias("word"))
    doc_freqs = dict(doc_terms.groupBy("word").count().collect())
    n_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _build_index_entry(
    template: Template, idf: Mapping[str, float], n_rare_words: int, slack: int
) -> tuple[str, dict]:
    """Return a template's anchor word and its entry of anchor-relative postings and key phrases."""
    words = _tokenize(template.text)
    spans = [
        _find_phrase_span(words, _tokenize(phrase))
        for phrase in template.key_phrases or [template.text]
    ]
    positions_by_rarity = sorted(
        range(len(words)), key=lambda pos: (-idf[words[pos]], -len(words[pos]), pos)
    )
    anchor_pos = next(
        pos for pos in positions_by_rarity if any(pos in span for span in spans)
    )

    def build_posting(pos: int) -> dict:
        return {
            "word": words[pos],
            "shift": pos - anchor_pos,
            "weight": idf[words[pos]],
        }

    postings = [build_posting(pos) for pos in positions_by_rarity[:n_rare_words]]
    phrases = [
        {
            "slack": 0 if anchor_pos in span else slack,
            "words": [*map(build_posting, span)],
        }
        for span in spans
    ]
    return words[anchor_pos], {
        "label": template.label,
        "anchor": anchor_pos,
        "weight": sum(posting["weight"] for posting in postings),
        "postings": postings,
        "phrases": phrases,
    }


def _place(words: Column, anchor_pos: Column, entry: Column, slack: int) -> Column:
    """Score the template `entry` aligned at `anchor_pos`; return null if a key phrase is missing."""

    def matches_at_offset(posting: Column, offset: Column) -> Column:
        return F.get(words, anchor_pos + posting.shift + offset).eqNullSafe(
            posting.word
        )

    def add_missing_weight(acc: Column, posting: Column) -> Column:
        is_present = F.exists(
            F.sequence(F.lit(-slack), F.lit(slack)),
            lambda offset: matches_at_offset(posting, offset),
        )
        return F.when(is_present, acc).otherwise(acc + posting.weight)

    def contains_phrase(phrase: Column) -> Column:
        offsets = F.sequence(-phrase.slack, phrase.slack)
        return F.exists(
            offsets,
            lambda offset: F.forall(
                phrase.words, lambda word: matches_at_offset(word, offset)
            ),
        )

    candidate = F.struct(
        entry.template.alias("template"),
        entry.label.alias("label"),
        F.greatest(anchor_pos - entry.anchor, F.lit(0)).cast("long").alias("start"),
        (
            1
            - F.aggregate(entry.postings, F.lit(0.0), add_missing_weight) / entry.weight
        ).alias("score"),
    )
    return F.when(F.forall(entry.phrases, contains_phrase), candidate)


def _text() -> Column:
    """Prefix `text` with a space so that every word follows a delimiter. Null is treated as empty."""
    return F.concat(F.lit(" "), F.coalesce("text", F.lit("")))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _words() -> Column:
    return F.regexp_extract_all(_ascii_lower(_text()), F.lit(WORD), 0)


def _build_word_pattern(words: Iterable[str]) -> str:
    """Build a regex matching a delimiter, then one of `words` as group 1, ignoring ASCII case."""
    valid_words = sorted({word for word in words if _tokenize(word) == [word]})
    return f"[{_BREAKS}](?i)({_build_grouped_alternation(valid_words)})(?![^{_BREAKS}])"


def _build_grouped_alternation(words: list[str], group_size: int = 5) -> str:
    """Apply `_build_trie_pattern` to groups of sorted words, each guarded by a first-letter lookahead.

    Alternatives are tried in order, so a group size near the square root of the alphabet size needs
    the fewest attempts.
    """
    initials = "".join(sorted({word[0] for word in words}))
    groups = [
        initials[start : start + group_size]
        for start in range(0, len(initials), group_size)
    ]
    group_patterns = [
        f"(?=[{g}])(?:{_build_trie_pattern([word for word in words if word[0] in g])})"
        for g in groups
    ]
    return "|".join(group_patterns) or "(?!)"


def _build_trie_pattern(words: list[str], depth: int = 3) -> str:
    """Build a regex alternation of the sorted words, nested by prefix to reduce backtracking."""
    if len(words) < 2 or not depth:
        return "|".join(words) if words else "(?!)"
    return "|".join(
        f"{prefix}(?:{_build_trie_pattern([word[1:] for word in group], depth - 1)})"
        for prefix, group in groupby(words, key=lambda word: word[:1])
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(
        WORD, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _find_phrase_span(words: list[str], phrase: list[str]) -> range:
    for start in range(len(words)):
        if phrase and words[start : start + len(phrase)] == phrase:
            return range(start, start + len(phrase))
    raise ValueError(f"the key phrase {phrase} is not part of its template")
