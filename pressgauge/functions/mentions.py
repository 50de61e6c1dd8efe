"""Detect mentions of tracked politicians in lowercased text.

Pass the text as a precomputed column. An expression would be re-evaluated for every pattern.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressgauge.roster import MIXED, Politician, Roster

_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_NEVER_MATCH = "(?!)"
_NAMED_GROUP_OR_BACKREFERENCE = re.compile(r"\(\?<\w|\\[1-9]")
# Matches a regex that has a required literal prefix and uses '|' only in simple, non-nested groups.
_REQUIRED_LITERAL_PREFIX = re.compile(
    r"(?P<letters>(?:\w(?![?*{]))++)(?:\\[^Q]|\([^()\[\\]*\)|[^|(\[\\])*"
)


def find_mentions(lower_text: Column, roster: Roster) -> Column:
    """Return the distinct names whose pattern matches as whole words, in roster order."""
    return _find_matching_names(
        lower_text, {politician.name: politician.pattern for politician in roster}
    )


def find_keyword_matches(lower_text: Column, roster: Roster) -> Column:
    """Return the names whose search keywords match as a whole-word phrase, in roster order."""
    phrase_patterns = {
        politician.name: r"\s+".join(map(re.escape, _parse_keywords(politician)))
        or _NEVER_MATCH
        for politician in roster
    }
    return _find_matching_names(lower_text, phrase_patterns)


def find_partial_matches(lower_text: Column, politician: Politician) -> Column:
    """Return the distinct words that equal or contain one of a politician's search keywords."""
    keyword_pattern = (
        "|".join(map(re.escape, _parse_keywords(politician))) or _NEVER_MATCH
    )
    words = F.regexp_extract_all(lower_text, F.lit(f"{_WORD_CHARACTER}+"), 0)
    matches = F.array_distinct(
        F.filter(words, lambda word: word.rlike(keyword_pattern))
    )
    return F.when(lower_text.rlike(keyword_pattern), matches)


def remove_mentions(lower_text: Column, roster: Roster) -> Column:
    """Replace every mention with a space."""
    # Patterns with named groups or backreferences would conflict if combined into one regex.
    standalone_patterns = [
        p.pattern for p in roster if _NAMED_GROUP_OR_BACKREFERENCE.search(p.pattern)
    ]
    combined_pattern = (
        "|".join(
            f"(?:{p.pattern})" for p in roster if p.pattern not in standalone_patterns
        )
        or _NEVER_MATCH
    )
    for pattern in (combined_pattern, *standalone_patterns):
        lower_text = F.regexp_replace(
            lower_text, _build_whole_word_pattern(pattern), " "
        )
    return lower_text


def categorize_mentions(names: Column) -> Column:
    """Return the name if there is exactly one, `Mixed` if there are several, or null if none."""
    return F.when(F.size(names) > 1, F.lit(MIXED)).otherwise(F.get(names, 0))


def category_rank(label: Column, roster: Roster) -> Column:
    """Return a category's position in the insertion order: roster order, with `Mixed` last."""
    return F.array_position(F.lit(roster.categories), label).cast("int")


def _find_matching_names(lower_text: Column, patterns: Mapping[str, str]) -> Column:
    matches = [
        F.when(
            _prefilter(lower_text, pattern)
            & lower_text.rlike(_build_whole_word_pattern(pattern)),
            name,
        )
        for name, pattern in patterns.items()
    ]
    return F.array_compact(F.array(*matches).cast("array<string>"))


def _prefilter(lower_text: Column, pattern: str) -> Column:
    """Build a cheap predicate that rejects most texts, using the pattern's literal prefix if any."""
    if prefix_match := _REQUIRED_LITERAL_PREFIX.fullmatch(pattern):
        return lower_text.contains(prefix_match["letters"])
    return lower_text.rlike(f"(?U){pattern}")


def _build_whole_word_pattern(pattern: str) -> str:
    # The leading lookahead skips the expensive lookbehind wherever the pattern cannot start.
    prefix_match = _REQUIRED_LITERAL_PREFIX.fullmatch(pattern)
    lookahead = f"(?={prefix_match['letters']})" if prefix_match else ""
    return f"(?U){lookahead}(?<!{_WORD_CHARACTER})(?:{pattern})(?!{_WORD_CHARACTER})"


def _parse_keywords(politician: Politician) -> list[str]:
    return politician.keywords.replace('"', "").lower().split()
