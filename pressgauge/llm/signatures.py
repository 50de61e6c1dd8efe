"""Shingling, MinHash signatures and signature-based similarity tests."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from pressgauge.llm.texts import split_words

SIGNATURE_SCHEMA = "struct<n_shingles: long, digest: binary, signature: binary>"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters that set the near-duplicate threshold and the false negative rate.

    A shingle is `shingle_words` consecutive words. Two shingle sets are similar if their Jaccard
    similarity is at least `percent` percent. A signature has `bands` times `rows` one-byte hashes.
    With the defaults, a pair at exactly 80% shares no band with probability 5e-6, and a pair at 85%
    with probability 6e-9.

    Signatures are compared `batch` hashes at a time. A pair is pruned once the posterior
    probability that it is similar falls below `miss` divided by the number of batches (Satuluri and
    Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6
    batch: int = 40
    miss: float = 1e-6

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
        `shingle_words` words has one shingle of all its words, and a text without words has none.
        """
        words, text_indices = split_words(pc.ascii_lower(texts))
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        # ngram_hashes[n][i] is the hash of the n + 1 words starting at word i.
        ngram_hashes = [word_hashes]
        for n in range(1, self.shingle_words):
            mixed = ngram_hashes[-1][:-1] * _GOLDEN_RATIO
            ngram_hashes.append((mixed ^ (mixed >> np.uint64(29))) + word_hashes[n:])
        sets = []
        for start, end in pairwise(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
        ):
            n = max(min(self.shingle_words, end - start) - 1, 0)
            shingles = np.sort(ngram_hashes[n][start : end - n])
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return sets

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
        n_hashes = self.bands * self.rows
        multipliers = (
            np.random.RandomState(0).randint(0, 1 << 32, (n_hashes, 1), np.uint32) | 1
        )
        sets, signatures = self.shingle_sets(texts), []
        for shingles in sets:
            values = (shingles >> np.uint64(32)).astype(np.uint32) | 1
            min_hashes = np.full(n_hashes, np.iinfo(np.uint32).max, np.uint32)
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * values[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            signatures.append((min_hashes >> 1).astype(np.uint8).tobytes())
        digests = [xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        columns = [
            pa.array(map(len, sets), pa.int64()),
            pa.array(digests),
            pa.array(signatures),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "signature"]
        )

    def hurdles(self) -> list[tuple[slice, int]]:
        """Return each hash batch's slice and the cumulative matches a pair needs to avoid pruning."""
        n_hashes = self.bands * self.rows
        similarity = self.percent / 100
        p_match = (
            similarity + (1 - similarity) / 256
        )  # Different minima can collide in one byte.
        starts = range(0, n_hashes, self.batch)
        thresholds = []
        for start in starts:
            # After m of n hashes match, a uniform prior becomes Beta(m + 1, n - m + 1). Its mass
            # above `p_match` is the probability of at most m successes in n + 1 trials.
            n = min(start + self.batch, n_hashes)
            pmf = (
                math.comb(n + 1, m) * p_match**m * (1 - p_match) ** (n + 1 - m)
                for m in range(n)
            )
            min_matches = sum(
                posterior < self.miss / len(starts) for posterior in accumulate(pmf)
            )
            thresholds.append((slice(start, start + self.batch), min_matches))
        return thresholds


class SequentialTest:
    """Prunes candidate pairs by comparing their MinHash signatures one batch at a time."""

    def __init__(
        self, signatures: list[bytes], bands: int, thresholds: list[tuple[slice, int]]
    ):
        self._hashes = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(signatures), -1
        )
        by_band = self._hashes.reshape(len(signatures), bands, -1)
        self._bands = by_band @ (
            np.uint64(257) ** np.arange(by_band.shape[2], dtype=np.uint64)
        )
        self._hurdles = thresholds

    def survivors(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` that share a band with `row` and meet every batch's threshold."""
        candidates = candidates[
            (self._bands[candidates] == self._bands[row]).any(axis=1)
        ]
        n_matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in self._hurdles:
            if not len(candidates):
                break
            n_matches += (
                self._hashes[candidates, batch] == self._hashes[row, batch]
            ).sum(axis=1)
            candidates = candidates[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
        return candidates
