"""A toxicity classifier trained with positive-unlabelled (PU) learning.

No negative labels are required. The loss on clean texts is estimated as the loss on unlabelled
texts minus the class prior times the loss on toxic texts. When that estimate is negative, which
signals overfitting, the gradient step is reversed (Kiryo et al., "Positive-Unlabeled Learning
with Non-Negative Risk Estimator", 2017).

The model is linear in the length-normalized frequencies of words and word prefixes. Spark selects
the terms that are significantly more common in toxic texts, NumPy fits their weights on a bounded
sample, and scoring is a scan without a shuffle. `text` is the only input column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.llm.adam import Adam
from pressgauge.llm.frames import sample_distinct, to_valid_utf8
from pressgauge.llm.texts import iter_slices, split_words

PREFIX_LENGTHS = (3, 4, 5, 6)
WINDOW_WORDS = 512
MIN_EVIDENCE = 6.0  # Minimum likelihood-ratio statistic for a term to be selected.
MIN_PRECISION = (
    0.25  # Minimum estimated fraction of toxic texts among those containing the term.
)
L1_PENALTY = 3e-3
TRAINING_STEPS = 200


class ToxicityModel(NamedTuple):
    """A linear model with one weight per term, then a text-length weight and the intercept."""

    terms: list[str]
    weights: np.ndarray


def train_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_toxic: int = 4000,
    max_unlabelled: int = 16000,
) -> ToxicityModel:
    """Train on at most `max_toxic` toxic and `max_unlabelled` unlabelled distinct `text` values.

    `prior` is the fraction of unlabelled texts that are toxic. If either input is empty or the
    prior is 0 or 1, there are no classes to separate, and the model scores every text as the prior.
    """
    odds = max(prior, 1e-9) / max(1 - prior, 1e-9)
    toxic_sample = sample_distinct(
        toxic.select(to_valid_utf8().alias("text")), "text", max_toxic
    )
    unlabelled_sample = sample_distinct(
        unlabelled.select(to_valid_utf8().alias("text")), "text", max_unlabelled
    )
    n_toxic = toxic_sample.count()
    n_unlabelled = unlabelled_sample.count()
    if not (n_toxic and n_unlabelled and 0 < prior < 1):
        return ToxicityModel([], np.array([0, math.log(odds)]))

    sample = toxic_sample.withColumn("toxic", F.lit(True))
    sample = sample.union(unlabelled_sample.withColumn("toxic", F.lit(False)))
    terms = _select_informative_terms(sample, n_toxic, n_unlabelled, prior)

    @F.arrow_udf("struct<n_words: long, terms: array<long>, counts: array<long>>")
    def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = pa.array(terms, pa.string())
        for texts in batches:
            for chunk in iter_slices(texts):
                words, text_indices = _words(texts[chunk])
                yield _TermCounts.of(
                    words, text_indices, len(texts[chunk]), vocab
                ).as_rows()

    examples = sample.select(
        "toxic", F.xxhash64("text").alias("key"), count_terms("text").alias("row")
    )
    examples = examples.toArrow().sort_by(
        [("toxic", "ascending"), ("key", "ascending")]
    )
    initial_weights = np.append(np.zeros(len(terms) + 1), math.log(odds))
    counts = _TermCounts.from_rows(examples["row"].combine_chunks())
    return ToxicityModel(
        terms,
        _minimise_risk(counts, examples["toxic"].to_numpy(), prior, initial_weights),
    )


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the toxicity score of the `text` column, from 0 to 1.

    A long text is not truncated: it is split into equal windows of at most `WINDOW_WORDS` words and
    gets the maximum window score, so a toxic passage is not diluted by the rest. Null text is
    scored as empty. The score depends only on the text, so identical texts get identical scores.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = pa.array(model.terms, pa.string())
        for texts in batches:
            for chunk in iter_slices(texts):
                words, text_indices = _words(texts[chunk])
                lengths = np.bincount(text_indices, minlength=len(texts[chunk]))
                n_windows = np.maximum(-(-lengths // WINDOW_WORDS), 1)
                window_offsets = np.cumsum(n_windows) - n_windows
                positions = (
                    np.arange(len(text_indices))
                    - (np.cumsum(lengths) - lengths)[text_indices]
                )
                window_indices = (
                    window_offsets[text_indices]
                    + positions * n_windows[text_indices] // lengths[text_indices]
                )
                design = _TermCounts.of(
                    words, window_indices, n_windows.sum(), vocab
                ).design(len(vocab))
                yield pa.array(
                    np.maximum.reduceat(design.scores(model.weights), window_offsets)
                )

    return score(to_valid_utf8())


def compute_risk_gradients(
    scores: np.ndarray, is_toxic: np.ndarray, prior: float
) -> np.ndarray:
    """Return the non-negative PU gradient for each example's margin, under the sigmoid loss."""
    positive_weights = prior * is_toxic / is_toxic.sum()
    negative_weights = ~is_toxic / (~is_toxic).sum() - positive_weights
    sigmoid_grad = scores * (1 - scores)
    return (
        (negative_weights - positive_weights) * sigmoid_grad
        if negative_weights @ scores >= 0
        else -negative_weights * sigmoid_grad
    )


def _minimise_risk(
    counts: _TermCounts, is_toxic: np.ndarray, prior: float, weights: np.ndarray
) -> np.ndarray:
    """Fit the weights. Term weights are non-negative and L1-regularized, so most end at zero."""
    design = counts.design(len(weights) - 2)
    optimiser = Adam(rate=0.1)
    for _ in range(TRAINING_STEPS):
        margin_grads = compute_risk_gradients(design.scores(weights), is_toxic, prior)
        gradient = np.bincount(
            design.columns, design.values * margin_grads[design.rows], len(weights)
        )
        gradient[:-2] += L1_PENALTY / math.sqrt(is_toxic.sum())
        weights = weights + optimiser.step(gradient)
        weights[:-2] = np.maximum(weights[:-2], 0)
    return weights


def _select_informative_terms(
    sample: DataFrame, n_toxic: int, n_unlabelled: int, prior: float
) -> list[str]:
    """Return the terms that occur significantly more often in toxic than in unlabelled texts."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                words, text_indices = _words(batch["text"][chunk])
                is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)
                for terms, word_indices in _iter_terms(words):
                    terms = terms.dictionary_encode()
                    pairs = np.unique(
                        text_indices[word_indices] << 32 | terms.indices.to_numpy()
                    )
                    bins = 2 * (pairs & 0xFFFFFFFF) + is_toxic[pairs >> 32]
                    counts = np.bincount(bins, minlength=2 * len(terms.dictionary))
                    columns = [terms.dictionary, counts[1::2], counts[::2]]
                    yield pa.record_batch(columns, ["term", "toxic", "other"])

    doc_freqs = sample.mapInArrow(
        count_doc_frequencies, "term string, toxic long, other long"
    )
    doc_freqs = doc_freqs.groupBy("term").agg(
        F.sum("toxic").alias("n"), F.sum("other").alias("other")
    )
    toxic_rate = F.col("n") / n_toxic
    base_rate = F.greatest((F.col("other") + 0.5) / n_unlabelled, prior * toxic_rate)
    lr_statistic = (
        2
        * n_toxic
        * (toxic_rate * F.log(toxic_rate / base_rate) - toxic_rate + base_rate)
    )
    is_informative = (lr_statistic >= MIN_EVIDENCE) & (
        prior * toxic_rate / base_rate >= MIN_PRECISION
    )
    selected = doc_freqs.filter(
        (F.col("n") > 1) & (toxic_rate > base_rate) & is_informative
    )
    return sorted(row.term for row in selected.select("term").collect())


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased alphanumeric words and the index of the text containing each one."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " ")
    )


def _iter_terms(words: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the words, then their prefixes of each length, along with the source word indices."""
    yield words, np.arange(len(words))
    lengths = pc.utf8_length(words).to_numpy()
    for length in PREFIX_LENGTHS:
        word_indices = np.flatnonzero(lengths > length)
        prefixes = pc.utf8_slice_codeunits(words.take(word_indices), 0, length)
        yield pc.binary_join_element_wise(prefixes, "", "-"), word_indices


class _DesignMatrix(NamedTuple):
    """A sparse matrix in COO format, with one row per text and one column per weight."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return (
            1 + np.tanh(np.bincount(self.rows, self.values * weights[self.columns]) / 2)
        ) / 2


class _TermCounts(NamedTuple):
    """The word count of each text, and sparse (text, term, count) entries sorted by text."""

    n_words: np.ndarray
    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, words: pa.Array, text_indices: np.ndarray, n_texts: int, vocab: pa.Array
    ) -> _TermCounts:
        matches = []
        for terms, word_indices in _iter_terms(words):
            term_ids = pc.index_in(terms, vocab).fill_null(-1).to_numpy()
            matches.append(
                text_indices[word_indices[term_ids >= 0]] << 32
                | term_ids[term_ids >= 0]
            )
        pairs, counts = np.unique(np.concatenate(matches), return_counts=True)
        return cls(
            np.bincount(text_indices, minlength=n_texts),
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            counts,
        )

    @classmethod
    def from_rows(cls, rows: pa.StructArray) -> _TermCounts:
        n_words, terms, counts = rows.flatten()
        columns = (
            n_words,
            pc.list_parent_indices(terms),
            terms.flatten(),
            counts.flatten(),
        )
        return cls(*(column.to_numpy() for column in columns))

    def as_rows(self) -> pa.StructArray:
        offsets = np.searchsorted(self.texts, np.arange(len(self.n_words) + 1)).astype(
            np.int32
        )
        lists = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (self.terms, self.counts)
        ]
        return pa.StructArray.from_arrays(
            [self.n_words, *lists], ["n_words", "terms", "counts"]
        )

    def design(self, n_terms: int) -> _DesignMatrix:
        """Build the features: term densities (one use in 180 words is 1), log length, intercept."""
        densities = np.log2(1 + self.counts * 300 / (self.n_words[self.texts] + 120))
        all_rows = np.arange(len(self.n_words))
        ones = np.ones(len(self.n_words), np.int64)
        return _DesignMatrix(
            np.concatenate([self.texts, all_rows, all_rows]),
            np.concatenate([self.terms, n_terms * ones, (n_terms + 1) * ones]),
            np.concatenate([densities, np.log((self.n_words + 1) / 250), ones]),
        )
