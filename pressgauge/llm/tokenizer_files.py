"""Load byte-level BPE tokenizers from the JSON files of the `tokenizers` library."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

from tokenizers import Tokenizer

# Default split regex of the ByteLevel pre-tokenizer, used unless a custom split precedes it.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The vocabulary encodes these bytes as themselves and the rest as code points starting at 256.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_TO_BYTES = dict(enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), start=256))
# Unsupported model and added-token options that would change the tokenization.
_MODEL_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)
_TOKEN_OPTIONS = "single_word lstrip rstrip normalized".split()


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class BpeTokenizerSpec:
    """A tokenizer as plain data, serialized with each task so executors do not need the file.

    `definition` is the full tokenizer JSON, `normalizers` lists the text normalization steps,
    `pattern` is the regex that matches words, `merges` holds (left, right, merged) ids in rank
    order, and `word_end` is the suffix appended to the last symbol of a word.
    """

    definition: str
    normalizers: list[dict]
    pattern: str
    vocabulary: dict[bytes, int]
    merges: list[tuple[int, int, int]]
    word_end: bytes
    specials: dict[str, int]

    @classmethod
    def read(cls, path: str) -> BpeTokenizerSpec:
        """Load a tokenizer file, raising ValueError unless it is plain byte-level BPE."""
        config = json.loads(
            Tokenizer.from_str(Path(path).read_text(encoding="utf-8")).to_str()
        )
        model = config["model"]
        added_tokens = config["added_tokens"]
        normalizer = config["normalizer"]
        pattern = _get_word_pattern(config["pre_tokenizer"])
        is_unsupported = any(model.get(option) for option in _MODEL_OPTIONS)
        is_unsupported |= any(
            token[option] for token in added_tokens for option in _TOKEN_OPTIONS
        )
        if model["type"] != "BPE" or pattern is None or is_unsupported:
            raise ValueError(f"{path} is not a plain byte-level byte-pair tokenizer")
        vocab = model["vocab"]
        return cls(
            json.dumps(
                config | {"truncation": None, "padding": None}, ensure_ascii=False
            ),
            normalizer.get("normalizers", [normalizer]) if normalizer else [],
            pattern,
            {
                token.translate(_TO_BYTES).encode("latin-1"): id_
                for token, id_ in vocab.items()
            },
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in model["merges"]
            ],
            (model["end_of_word_suffix"] or "").encode(),
            {token["content"]: token["id"] for token in added_tokens},
        )

    def special_pattern(self) -> re.Pattern:
        """Return a regex whose `split` puts text at even indices and special tokens at odd ones."""
        longest_first = sorted(self.specials, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")


def _get_word_pattern(pre_tokenizer: dict | None) -> str | None:
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return _BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    return None
