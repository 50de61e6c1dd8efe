"""Byte-pair encoding (BPE) token counts, computed without materializing the tokens.

Each word starts as a linked list of symbols. The lowest-ranked adjacent pair is popped from a heap
and merged until no mergeable pair remains; the token count is the number of symbols minus the
number of merges. Each task caches the count per distinct word, and no shuffle is needed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from unicodedata import is_normalized

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from pressgauge.llm.frames import to_valid_utf8
from pressgauge.llm.tokenizer_files import BpeTokenizerSpec

MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 32
_TOMBSTONE = -1  # Marks both ends of the linked list and any symbol removed by a merge.


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `n_tokens`, the number of BPE tokens in the full `text`.

    No BOS or EOS token is added; a special token appearing in the text counts as one token. Null
    or empty text has 0 tokens. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output. Other columns pass through; an existing `n_tokens` is replaced.
    """
    tokenizer = BpeTokenizerSpec.read(tokenizer_file)

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = make_token_counter(tokenizer)
        return (
            pa.array([count(text.as_py()) for text in texts], pa.int64())
            for texts in batches
        )

    return docs.withColumn("n_tokens", count_tokens(to_valid_utf8()))


def make_token_counter(tokenizer: BpeTokenizerSpec) -> Callable[[str], int]:
    """Return a function that counts the tokens in a text, caching the count for each word."""
    split_on_specials = tokenizer.special_pattern().split
    split_words = _make_word_splitter(tokenizer)
    count_word_tokens = WordTokenCountCache(tokenizer).__getitem__

    def count(text: str) -> int:
        parts = split_on_specials(text)
        return len(parts) // 2 + sum(
            sum(map(count_word_tokens, split_words(part))) for part in parts[::2]
        )

    return count


def _make_word_splitter(tokenizer: BpeTokenizerSpec) -> Callable[[str], list[str]]:
    """Return a function that normalizes a text and splits it into words.

    Python's string methods are several times faster than the tokenizer's, and give identical
    results for NFC text with no capital sigma and no characters outside Python's Unicode database.
    """
    empty_model = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    hf_normalizer = Tokenizer.from_str(
        json.dumps(json.loads(tokenizer.definition) | empty_model)
    ).normalizer
    hf_split = Split(Regex(tokenizer.pattern), "removed", invert=True).pre_tokenize_str
    steps = [*map(_get_python_normalizer, tokenizer.normalizers)]
    pattern = regex.compile(tokenizer.pattern)

    def split_words(text: str) -> list[str]:
        is_printable = (
            text.replace("\n", "").replace("\r", "").replace("\t", "").isprintable()
        )
        if not (
            all(steps)
            and is_printable
            and "Σ" not in text
            and is_normalized("NFC", text)
        ):
            return [
                word
                for word, _ in hf_split(
                    hf_normalizer.normalize_str(text) if hf_normalizer else text
                )
            ]
        for step in steps:
            text = step(text)
        return pattern.findall(text)

    return split_words


def _get_python_normalizer(normalizer: dict) -> Callable[[str], str] | None:
    match normalizer:
        case {"type": "NFC"}:
            return str
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return lambda text: " ".join(f"<{text}>".split())[1:-1]
    return None


class WordTokenCountCache(dict):
    """Bounded cache of token counts by word, computed on a cache miss."""

    def __init__(self, tokenizer: BpeTokenizerSpec) -> None:
        vocab = tokenizer.vocabulary
        self._inner = [vocab[bytes([byte])] for byte in range(256)]
        self._last = [vocab[bytes([byte]) + tokenizer.word_end] for byte in range(256)]
        self._merged = [merged for _, _, merged in tokenizer.merges]
        # Indexed by left symbol, then right symbol. The extra last entry is for `_TOMBSTONE`.
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(vocab.values()) + 2)]
        for rank, (left, right, _) in enumerate(tokenizer.merges):
            self._ranks[left][right] = rank

    def __missing__(self, word: str) -> int:
        n_tokens = self._merged_length(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = n_tokens
        return n_tokens

    def _merged_length(self, word: str) -> int:
        """Count the symbols left after all merges, applied lowest rank first, leftmost on ties."""
        data = word.encode()
        ranks = self._ranks
        byte_ids = self._inner
        nodes = [
            _TOMBSTONE,
            *[byte_ids[byte] for byte in data[:-1]],
            self._last[data[-1]],
            _TOMBSTONE,
        ]
        size = len(nodes)
        prev_pos = list(range(-1, size - 1))
        next_pos = list(range(1, size + 1))
        # Each heap entry is encoded as rank * size + the position of the pair's left symbol.
        heap = [
            rank * size + pos
            for pos in range(1, size - 2)
            if (rank := ranks[nodes[pos]].get(nodes[pos + 1])) is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            rank, pos = divmod(heappop(heap), size)
            right = next_pos[pos]
            if ranks[nodes[pos]].get(nodes[right]) != rank:
                continue
            nodes[pos] = merged = self._merged[rank]
            nodes[right] = _TOMBSTONE
            next_pos[pos] = successor = next_pos[right]
            prev_pos[successor] = pos
            n_merges += 1
            if (rank := ranks[nodes[prev_pos[pos]]].get(merged)) is not None:
                heappush(heap, rank * size + prev_pos[pos])
            if (rank := ranks[merged].get(nodes[successor])) is not None:
                heappush(heap, rank * size + pos)
        return len(data) - n_merges
