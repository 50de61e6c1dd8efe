"""Harmonic bin packing of tokenized documents into training sequences.

A piece longer than `capacity / (k + 1)` and at most `capacity / k` belongs to size class `k`, and a
sequence of that class is closed when it holds exactly `k` pieces (Lee and Lee, "A Simple On-Line
Bin-Packing Algorithm", 1985). Each task needs only one open sequence per class and no data from
other tasks, so tokens are never shuffled.

Packing whole documents would waste about a fifth of the space on padding. A document that fits its
class poorly is therefore split at the next class's upper bound, and the remainder is reclassified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from pressgauge.llm.frames import to_valid_utf8
from pressgauge.llm.tokenizer_files import BpeTokenizerSpec

TOKEN_DTYPE = np.dtype("<u4")
TOKENS_PER_BATCH = 1 << 20

_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "size_class": pa.int32(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)


class Piece(NamedTuple):
    """A contiguous span of a document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first `length` ids and the remainder, which may be empty."""
        head = Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length])
        return head, Piece(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


@dataclass(frozen=True)
class HarmonicPackingConfig:
    """Parameters for harmonic packing.

    Pieces of at most `capacity / classes` tokens form the last size class, whose sequences are
    filled to capacity rather than by piece count. `max_padding` is the padding a document may
    cause, as a fraction of its tokens, before it is split for a better fit.
    """

    capacity: int = 2048
    classes: int = 12
    max_padding: float = 0.03

    def __post_init__(self) -> None:
        if not 1 <= self.classes <= self.capacity or self.max_padding < 0:
            raise ValueError(
                "classes must be between 1 and capacity, and max_padding at least 0"
            )

    def cut(self, remainder: Piece) -> Iterator[Piece]:
        """Split a document into pieces that each nearly fill their slot in a sequence."""
        allowed_padding = self.max_padding * remainder.doc_tokens
        while length := len(remainder.ids):
            k = self.capacity // length
            fits = k >= self.classes or (
                k > 0 and self.capacity // k - length <= allowed_padding
            )
            piece, remainder = remainder.split(
                length if fits else self.capacity // (k + 1)
            )
            yield piece

    def fill(self, pieces: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Pack pieces into sequences, yielding the size class and pieces of each.

        Sequences still open at the end of the input are repacked into the last class, so at most
        one sequence is left incomplete.
        """
        open_bins: dict[int, list[Piece]] = {}
        last_class_bin: list[Piece] = []
        free_tokens = self.capacity

        def add_to_last_class(remainder: Piece) -> Iterator[tuple[int, list[Piece]]]:
            nonlocal last_class_bin, free_tokens
            while len(remainder.ids):
                head, remainder = remainder.split(free_tokens)
                last_class_bin.append(head)
                free_tokens -= len(head.ids)
                if not free_tokens:
                    yield self.classes, last_class_bin
                    last_class_bin, free_tokens = [], self.capacity

        for piece in pieces:
            k = self.capacity // len(piece.ids)
            if k >= self.classes:
                yield from add_to_last_class(piece)
                continue
            open_bins.setdefault(k, []).append(piece)
            if len(open_bins[k]) == k:
                yield k, open_bins.pop(k)
        for open_bin in open_bins.values():
            for piece in open_bin:
                yield from add_to_last_class(piece)
        if last_class_bin:
            yield self.classes, last_class_bin


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    config: HarmonicPackingConfig = HarmonicPackingConfig(),
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize the documents, append `eos_id` to each, and pack them into one row per sequence.

    The output columns are `sequence_id` (unique but not consecutive), `size_class`, `n_tokens`
    (excluding padding), `token_ids` (`capacity` little-endian unsigned 32-bit ids) and `pieces`,
    which maps each span of ids back to its source document.

    A null or empty text is encoded as just `eos_id`, and a long text spans multiple sequences.
    Every row is packed, including duplicates and rows with a null `doc_id`. Other columns are
    ignored, and empty input produces empty output. Rows are sorted within each partition so that
    a retried task produces the same sequences.
    """
    tokenizer = BpeTokenizerSpec.read(tokenizer_file)
    merged_ids = [merged_id for _, _, merged_id in tokenizer.merges]
    if (
        tokenizer.normalizers
        or tokenizer.word_end
        or merged_ids != sorted(set(merged_ids))
    ):
        raise ValueError(
            f"{tokenizer_file} alters text or does not number its tokens by rank"
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenize_batches(batches, tokenizer, eos_id)
        bins = config.fill(
            piece for document in documents for piece in config.cut(document)
        )
        rows = (
            _build_sequence_row(k, pieces, config.capacity, pad_id)
            for k, pieces in bins
        )
        while batch_rows := list(islice(rows, 1 + TOKENS_PER_BATCH // config.capacity)):
            yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("long"), to_valid_utf8().alias("text"))
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    sequences = sorted_texts.mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its own slice of `token_ids`."""
    first_byte = F.col("offset") * TOKEN_DTYPE.itemsize + 1
    n_bytes = F.col("length") * TOKEN_DTYPE.itemsize
    pieces = sequences.select(
        "sequence_id", "size_class", F.inline("pieces"), "token_ids"
    )
    return pieces.withColumn("token_ids", F.substring("token_ids", first_byte, n_bytes))


def make_encoder(tokenizer: BpeTokenizerSpec) -> Callable[[str], np.ndarray]:
    """Return a tiktoken-based encoder that gives the same ids as `tokenizers`, 4x as fast."""
    special_ids = set(tokenizer.specials.values())
    ranks = {
        token: id_
        for token, id_ in tokenizer.vocabulary.items()
        if id_ not in special_ids
    }
    encoding = tiktoken.Encoding(
        "packing",
        pat_str=tokenizer.pattern,
        mergeable_ranks=ranks,
        special_tokens=tokenizer.specials,
    )

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except (
            ValueError
        ):  # tiktoken fails on a run of a million whitespace characters.
            hf_tokenizer = Tokenizer.from_str(tokenizer.definition)
            return np.array(
                hf_tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
            )

    return encode


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: BpeTokenizerSpec, eos_id: int
) -> Iterator[Piece]:
    """Tokenize each document and yield it as a single piece ending in `eos_id`."""
    encode = make_encoder(tokenizer)
    eos = np.array([eos_id], TOKEN_DTYPE)
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = np.concatenate([encode(text.as_py()), eos])
            yield Piece(doc_id.as_py(), len(ids), 0, ids)


def _build_sequence_row(
    size_class: int, pieces: list[Piece], capacity: int, pad_id: int
) -> dict:
    ids = np.full(capacity, pad_id, TOKEN_DTYPE)
    spans = []
    offset = 0
    for piece in pieces:
        ids[offset : offset + len(piece.ids)] = piece.ids
        spans.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return dict(
        size_class=size_class, n_tokens=offset, token_ids=ids.tobytes(), pieces=spans
    )
