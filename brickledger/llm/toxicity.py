"""A toxicity classifier on subword embeddings (after Joulin et al., "Bag of Tricks", EACL 2017).

Each word is represented by hashes of itself and its character n-grams, so an unseen misspelling
shares most of its embeddings with the word it obfuscates. A text is represented by the mean of
these embeddings, which a linear softmax layer maps to two class probabilities. The embeddings and
the softmax layer are trained jointly.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickledger.llm.arrays import (
    group_sums,
    counts_to_offsets,
    group_indices,
    concat_ranges,
    hash_integers,
)
from brickledger.llm.corpus import text_or_empty
from brickledger.llm.training import (
    Sample,
    SampleLimits,
    fit_on_executor,
    labelled_sample,
)
from brickledger.llm.words import (
    iter_text_chunks,
    hash_strings,
    split_words,
    utf8_buffers,
)

NGRAM_LENGTHS = range(3, 7)

# Pad every average with this many zero vectors (about 100 words) so that a single spurious
# n-gram cannot cause a very short text to be classified as toxic.
PADDING_SUBWORDS = 1500

# The lasso penalty halves at this embedding norm, to avoid over-shrinking informative embeddings.
_SMOOTHING_LENGTH = 4

# A predictive subword makes up about 1/1000 of an average, so the initial softmax weights are large.
_WEIGHT_SCALE = 30

_CLASS_SIGNS = np.array([-1, 1], np.float32)


@dataclass(frozen=True)
class ToxicityOptions:
    """Training options. ``sparsity`` is the threshold, in standard errors, for a nonzero embedding."""

    sample: SampleLimits = SampleLimits()
    buckets: int = 1 << 19
    dimensions: int = 8
    steps: int = 60
    learning_rate: float = 0.5
    sparsity: float = 0.7
    seed: int = 0


class ToxicityModel(NamedTuple):
    """Model parameters: one embedding per subword hash bucket, plus softmax weights and bias."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def margins(self, bags: "SubwordBags") -> np.ndarray:
        """Return each text's toxic logit minus its non-toxic logit, which determines the softmax.

        Averaging commutes with the linear layer, so the embeddings are projected first.
        """
        projected = self.embeddings @ (self.weights @ _CLASS_SIGNS)
        return bags.average(projected).astype(float) + self.bias @ _CLASS_SIGNS

    def score(self, texts: pa.Array) -> np.ndarray:
        bags = (
            SubwordBags(chunk, len(self.embeddings))
            for chunk in iter_text_chunks(texts)
        )
        return _softmax(np.concatenate([self.margins(bag) for bag in bags]))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, options: ToxicityOptions = ToxicityOptions()
) -> ToxicityModel:
    """Train on documents labelled 0 or 1 in ``labels.toxic``, up to the ``options.sample`` limits.

    With no labels, the model classifies every text as non-toxic.
    """
    sample = labelled_sample(docs, labels, "toxic", options.sample)
    return ToxicityModel(*fit_on_executor(sample, partial(fit, options=options)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic.

    The score depends only on the text, so other columns are ignored and duplicate rows get the same
    score. Null or empty texts are scored by the bias alone. Empty input produces empty output.
    """
    return docs.select("doc_id", _score_column(docs, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_score_column(docs, model) < threshold)


def fit(sample: Sample, options: ToxicityOptions = ToxicityOptions()) -> ToxicityModel:
    """Minimize cross-entropy using Adam, with a group lasso penalty on the embeddings.

    Only a few percent of words are abusive, so the penalty is important: it keeps the embeddings
    of all other words at zero, which prevents them from overfitting the sample.
    """
    rng = np.random.default_rng(options.seed)
    model = ToxicityModel(
        np.zeros((options.buckets, options.dimensions), np.float32),
        rng.normal(scale=_WEIGHT_SCALE, size=(options.dimensions, 2)).astype(
            np.float32
        ),
        np.log(np.bincount(sample.labels, minlength=2) + [1, 0.5]),
    )
    if len(set(sample.labels)) < 2:
        return model
    bags = SubwordBags(sample.texts, options.buckets)
    penalty = bags.chance_pull(options.sparsity * sample.labels.std())
    embedding_optimizer = _Adam(model.embeddings)
    weight_optimizer = _Adam(model.weights)
    is_active = np.zeros(options.buckets, bool)
    for step in range(options.steps):
        lr = options.learning_rate * (1 - step / options.steps)
        grad = bags.spread(_fit_bias_and_get_errors(model, bags, sample.labels))
        is_active |= np.abs(grad) > penalty
        active = np.flatnonzero(is_active)
        direction = model.weights @ _CLASS_SIGNS
        weight_optimizer.descend(
            np.outer(grad[active] @ model.embeddings[active], _CLASS_SIGNS), lr
        )
        step_sizes = embedding_optimizer.descend(
            np.outer(grad[active], direction), lr, active
        )
        norms = np.linalg.norm(model.embeddings[active], axis=1, keepdims=True)
        scaled_penalty = penalty[active, None] / (1 + norms / _SMOOTHING_LENGTH)
        shrinkage = step_sizes * scaled_penalty * np.linalg.norm(direction)
        model.embeddings[active] *= np.maximum(1 - shrinkage / (norms + 1e-12), 0)
    _fit_bias_and_get_errors(model, bags, sample.labels)
    return model


class SubwordBags:
    """Sparse text-by-bucket matrix, factored into text-by-word and word-by-bucket matrices."""

    def __init__(self, texts: pa.Array, buckets: int):
        vocabularies = []
        word_ids = []
        counts = []
        sizes = []
        vocab_offset = 0
        for chunk in iter_text_chunks(texts):
            words = split_words(chunk)
            pairs = group_indices(np.diff(words.offsets)) << 32 | words.codes
            pairs, pair_counts = np.unique(pairs, return_counts=True)
            vocabularies.append(
                pc.utf8_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
            )
            word_ids.append(pairs.astype(np.int32) + vocab_offset)
            counts.append(pair_counts.astype(np.float32))
            sizes.append(np.bincount(pairs >> 32, minlength=len(chunk)))
            vocab_offset += len(words.vocabulary)
        vocabulary = pa.concat_arrays(vocabularies).dictionary_encode()
        self._words = vocabulary.indices.to_numpy()[np.concatenate(word_ids)]
        self._text_offsets = counts_to_offsets(np.concatenate(sizes))
        self._blocks = list(subword_buckets(vocabulary.dictionary, buckets))
        self._buckets = buckets
        self._shares = np.concatenate(counts)
        # _shares still holds raw counts here, so average() returns each text's subword count.
        padded_counts = self.average(np.ones(buckets, np.float32)) + PADDING_SUBWORDS
        self._shares /= np.repeat(padded_counts, np.diff(self._text_offsets))

    def average(self, by_bucket: np.ndarray) -> np.ndarray:
        """Average per-bucket values over each text's subwords."""
        sums = [
            group_sums(by_bucket[subwords], offsets)
            for subwords, offsets in self._blocks
        ]
        by_word = np.concatenate([by_bucket[:0], *sums])
        return group_sums(by_word[self._words] * self._shares, self._text_offsets)

    def spread(self, by_text: np.ndarray) -> np.ndarray:
        """Backpropagate per-text errors to the buckets (the transpose of ``average``)."""
        by_entry = np.repeat(by_text.astype(np.float32), np.diff(self._text_offsets))
        return self._sum_by_bucket(by_entry * self._shares)

    def chance_pull(self, error_scale: float) -> np.ndarray:
        """Estimate the per-bucket noise in ``spread`` for errors of magnitude ``error_scale``.

        This is the standard error, which is larger for n-grams shared by many words in a text,
        plus an allowance for one or two mislabelled texts.
        """
        sums = self._sum_by_bucket(self._shares)
        squares = self._sum_by_bucket(self._shares**2)
        standard_error = np.sqrt(squares + (2 * sums) ** 2 / len(self._text_offsets))
        return error_scale * standard_error + 1.5 * squares / np.maximum(sums, 1e-12)

    def _sum_by_bucket(self, by_entry: np.ndarray) -> np.ndarray:
        block_offsets = counts_to_offsets(
            [len(offsets) - 1 for _, offsets in self._blocks]
        )
        by_word = np.zeros(block_offsets[-1], np.float32)
        by_bucket = np.zeros(self._buckets, np.float32)
        np.add.at(by_word, self._words, by_entry)
        for (subwords, offsets), values in zip(
            self._blocks, np.split(by_word, block_offsets[1:])
        ):
            np.add.at(by_bucket, subwords, np.repeat(values, np.diff(offsets)))
        return by_bucket


def subword_buckets(
    words: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of bucket ids for each word and the n-grams of ``<word>``, with word offsets."""
    for chunk in iter_text_chunks(words.cast(pa.string())):
        delimited = pc.binary_join_element_wise("<", chunk, ">", "")
        lengths = pc.utf8_length(delimited).to_numpy()
        code_points = np.frombuffer(
            utf8_buffers(delimited)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        positions = concat_ranges(0, lengths)
        remaining_chars = np.repeat(lengths, lengths) - positions
        hashes = [np.repeat(hash_strings(chunk), lengths)]
        is_valid = [positions == 0]
        rolling_hash = np.zeros(len(code_points), np.uint64)
        for n in range(1, NGRAM_LENGTHS.stop):
            rolling_hash = hash_integers(rolling_hash + np.roll(code_points, 1 - n))
            if n in NGRAM_LENGTHS:
                hashes.append(rolling_hash)
                is_valid.append(remaining_chars >= n)
        is_valid = np.column_stack(is_valid)
        bucket_ids = (np.column_stack(hashes)[is_valid] % buckets).astype(np.int32)
        yield bucket_ids, counts_to_offsets(is_valid.sum(axis=1))[
            counts_to_offsets(lengths)
        ]


class _Adam:
    """Adam optimizer (Kingma and Ba, ICLR 2015) with one step size per parameter row."""

    def __init__(self, parameter: np.ndarray):
        self._parameter = parameter
        self._mean = np.zeros_like(parameter)
        self._square, self._steps = np.zeros((2, *parameter.shape[:-1], 1))

    def descend(self, gradient: np.ndarray, lr: float, rows=slice(None)) -> np.ndarray:
        """Update the given ``rows`` in place and return the step sizes used."""
        self._steps[rows] += 1
        self._mean[rows] += 0.1 * (gradient - self._mean[rows])
        self._square[rows] += 0.01 * (
            (gradient**2).mean(-1, keepdims=True) - self._square[rows]
        )
        step_sizes = lr / (
            np.sqrt(self._square[rows] / (1 - 0.99 ** self._steps[rows])) + 1e-12
        )
        self._parameter[rows] -= (
            step_sizes * self._mean[rows] / (1 - 0.9 ** self._steps[rows])
        )
        return step_sizes


def _softmax(margins: np.ndarray) -> np.ndarray:
    """Return the softmax probability of the toxic class."""
    return np.exp(margins - np.logaddexp(0, margins))


def _fit_bias_and_get_errors(
    model: ToxicityModel, bags: SubwordBags, labels: np.ndarray
) -> np.ndarray:
    """Fit the bias in place by bisection so that the residuals sum to zero, and return them."""
    margins, shift = model.margins(bags), 0.0
    for step_size in 2.0 ** np.arange(5, -15, -1):
        shift -= step_size * np.sign((_softmax(margins + shift) - labels).sum())
    model.bias[1] += shift
    return _softmax(margins + shift) - labels


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    # The broadcast size is fixed by the model's bucket count and embedding dimensions.
    parameters = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(ToxicityModel(*parameters.value).score(texts))

    return F.arrow_udf(score, "double")(text_or_empty())
