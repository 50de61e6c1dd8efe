"""Lookup tables for the sentiment scorer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import is_broadcastable, collect_config_rows

BOOSTER = "booster"
DAMPENER = "dampener"
NEGATOR = "negator"

WORD_SALTS = 64


class PhraseRules(NamedTuple):
    """Phrase and punctuation rules, used only by the full scoring rule set.

    An idiom's valence overrides that of a lexicon word inside or directly after it. A two-token
    hedge dampens the next word. One of the punctuation `marks` is stripped from a word's start or end.
    """

    idioms: Mapping[str, float]
    hedges: Sequence[str]
    marks: Sequence[str]

    @classmethod
    def from_table(cls, table: DataFrame) -> PhraseRules:
        """Load the rules from a `scorer_phrases` table."""
        rows = collect_config_rows(table)
        idioms = {row.phrase: float(row.valence) for row in rows if row.kind == "idiom"}
        return cls(
            idioms,
            *([r.phrase for r in rows if r.kind == k] for k in ("hedge", "mark")),
        )


ENGLISH_PHRASES = PhraseRules(
    idioms={
        "the shit": 3.0,
        "the bomb": 3.0,
        "bad ass": 1.5,
        "yeah right": -2.0,
        "cut the mustard": 2.0,
        "kiss of death": -1.5,
        "hand to mouth": -2.0,
    },
    hedges=("kind of", "sort of", "just enough"),
    marks=". ! ? , ; : - ' \" !! !!! ?? ??? ?!? !?! ?!?! !?!?".split(),
)


class Vocabulary(NamedTuple):
    """`lexicon` (token, valence) and `modifiers` (token, kind), with unique lowercase tokens."""

    lexicon: DataFrame
    modifiers: DataFrame
    phrases: DataFrame | None = None

    def for_joins(self) -> Vocabulary:
        """Return a copy with each lookup table broadcast or, if too large, replicated per `salt`."""

        def broadcast_or_salt(table: DataFrame) -> DataFrame:
            all_salts = F.explode(F.sequence(F.lit(0), F.lit(WORD_SALTS - 1)))
            return (
                F.broadcast(table)
                if is_broadcastable(table)
                else table.withColumn("salt", all_salts)
            )

        return Vocabulary(
            broadcast_or_salt(self.lexicon),
            broadcast_or_salt(self.modifiers),
            self.phrases,
        )

    def read_phrases(self) -> PhraseRules:
        """Load the rules from the `phrases` table, defaulting to `ENGLISH_PHRASES`."""
        return (
            ENGLISH_PHRASES
            if self.phrases is None
            else PhraseRules.from_table(self.phrases)
        )
