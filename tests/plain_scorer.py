"""Plain Python reference implementation of the full sentiment rules, applied token by token."""

import math
import string
from pathlib import Path

from tests.compare import read_table_records

# Default English phrases, used when the data directory has no scorer_phrases table.
IDIOMS = {
    "the shit": 3,
    "the bomb": 3,
    "bad ass": 1.5,
    "yeah right": -2,
    "cut the mustard": 2,
}
IDIOMS |= {"kiss of death": -1.5, "hand to mouth": -2}
HEDGES = ["kind of", "sort of", "just enough"]
PUNCTUATION_MARKS = [
    *".!?,;:-'\"",
    "!!",
    "!!!",
    "??",
    "???",
    "?!?",
    "!?!",
    "?!?!",
    "!?!?",
]


class ReferenceScorer:
    """Scores one text at a time using the vocabulary tables in a data directory."""

    def __init__(self, data_dir):
        lexicon, modifiers = (
            read_table_records(data_dir, t) for t in ("lexicon", "modifier_words")
        )
        self.valences = {row["token"]: float(row["valence"]) for row in lexicon}
        self.kinds = {row["token"]: row["kind"] for row in modifiers}
        self.idioms = IDIOMS
        self.hedges = HEDGES
        self.marks = PUNCTUATION_MARKS
        if Path(data_dir, "scorer_phrases.parquet").exists():
            phrases = read_table_records(data_dir, "scorer_phrases")
            self.idioms, self.hedges, self.marks = (
                {
                    row["phrase"]: float(row["valence"])
                    for row in phrases
                    if row["kind"] == kind
                }
                for kind in ("idiom", "hedge", "mark")
            )

    def compound(self, text):
        tokens = [
            _strip_punctuation(raw_token, self.marks)
            for raw_token in text.split()
            if len(raw_token) > 1
        ]
        lower_tokens = [token.lower() for token in tokens]
        but_index = lower_tokens.index("but") if "but" in lower_tokens else None
        caps_boost = 0 if all(token.isupper() for token in tokens) else 0.733
        padded_tokens = ["", "", "", *tokens, "", ""]

        total = 0
        for index, token in enumerate(tokens):
            if token.lower() in self.valences:
                first_index = tokens.index(token)
                weight = (
                    1
                    if but_index in (None, index)
                    else 0.5 if index < but_index else 1.5
                )
                total += weight * self.value(
                    padded_tokens[first_index : first_index + 6], caps_boost
                )
        if round(total, 10):
            question_count = text.count("?")
            question_boost = (
                0.96
                if question_count > 3
                else 0.18 * question_count if question_count > 1 else 0
            )
            total += math.copysign(
                0.292 * min(text.count("!"), 4) + question_boost, total
            )
        return round(total / math.sqrt(total * total + 15), 4)

    def value(self, window, caps_boost):
        """Return the context-adjusted valence of the fourth token in a six-token window."""
        prev3, prev2, prev1, word, next_word, _ = window
        if self.degree(word) or f"{word} {next_word}".lower() == "kind of":
            return 0
        valence = self.valences[word.lower()]
        if word.isupper():
            valence += caps_boost if valence > 0 else -caps_boost

        intensifiers = ("so", "this")
        lookback = [
            (prev1, 1, None),
            (prev2, 0.95, prev2 == "never" and prev1 in intensifiers and 1.5),
            (
                prev3,
                0.9,
                (prev3 == "never" and prev2 in intensifiers or prev1 in intensifiers)
                and 1.25,
            ),
        ]
        for token, decay, emphasis in lookback:
            if not self.modifies(token):
                continue
            if self.degree(token):
                boost = decay * (self.degree(token) + caps_boost * token.isupper())
                valence += -boost if valence < 0 else boost
            is_negator = (
                self.kinds.get(token.lower()) == "negator" or "n't" in token.lower()
            )
            valence *= emphasis or (-0.74 if is_negator else 1)

        if self.modifies(prev3):
            spans = [(3, 6), (3, 5), (2, 4), (1, 4), (1, 3), (0, 3), (0, 2)]
            phrases = [" ".join(window[start:end]) for start, end in spans]
            valence = next(
                (self.idioms[p] for p in phrases if p in self.idioms), valence
            )
            if f"{prev3} {prev2}" in self.hedges or f"{prev2} {prev1}" in self.hedges:
                valence -= 0.293
        if prev1.lower() == "least" and prev2.lower() not in ("at", "very"):
            valence *= -0.74
        return valence

    def modifies(self, token):
        return bool(token) and token.lower() not in self.valences

    def degree(self, token):
        return {"booster": 0.293, "dampener": -0.293}.get(
            self.kinds.get(token.lower()), 0
        )


def _strip_punctuation(token, marks):
    word = token.strip(string.punctuation)
    if word == token or len(word) < 2 or set(word) & set(string.punctuation):
        return token
    return word if any(token in (word + mark, mark + word) for mark in marks) else token
