"""A k-nearest-neighbour classifier for document quality.

Texts are compared in a latent semantic space (Deerwester et al., 1990): hashed tf-idf vectors,
projected onto the leading singular vectors of the labelled sample. The sample's vectors are
broadcast, and each task multiplies blocks of its documents by all of them, so the neighbours are
exact and the corpus is never shuffled.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickledger.llm.arrays import group_indices, run_starts, hash_integers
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

# Each word yields two features: the word itself and its shape, a language-agnostic layout signal.
WORD_BUCKETS = 1024
FORM_BUCKETS = 512

_BLOCK_ROWS = 256
_REPEAT_MARKER = np.uint64(1)

# Character class of each byte: lowercase, uppercase, digit, or one class per other ASCII character.
_BYTE_CLASSES = np.array([value if value < 0x80 else ord("a") for value in range(256)])
for _first, _last in ("az", "AZ", "09"):
    _BYTE_CLASSES[ord(_first) : ord(_last) + 1] = ord(_first)
_BYTE_CLASS_BITS = np.uint64(1) << (
    np.unique(_BYTE_CLASSES, return_inverse=True)[1] % 63 + 1
).astype(np.uint64)


@dataclass(frozen=True)
class QualityOptions:
    """Training options. The broadcast model stores ``dimensions`` floats per ``sample`` row."""

    sample: SampleLimits = SampleLimits()
    dimensions: int = 64
    neighbours: int = 7


class QualityModel(NamedTuple):
    """The projection from term frequencies to the latent space, and the labelled unit vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return a unit vector for each text, or zeros if it has no known terms."""
        return np.concatenate(
            [
                _normalize_rows(term_frequencies(chunk) @ self.projection)
                for chunk in iter_text_chunks(texts)
            ]
        )

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean label of each vector's neighbours, weighted by cosine similarity."""
        similarities = vectors @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None]
        row_idx, neighbour_idx = np.nonzero(
            similarities >= np.maximum(kth_similarity, np.finfo(np.float32).tiny)
        )
        weights = similarities[row_idx, neighbour_idx].astype(float)
        total_weight = np.bincount(row_idx, weights, len(vectors))
        positive_weight = np.bincount(
            row_idx, weights * self.labels[neighbour_idx], len(vectors)
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=np.zeros(len(vectors)),
            where=total_weight > 0,
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        if not len(self.labels):
            return np.zeros(len(texts))
        blocks = np.split(
            self.embed(texts), range(_BLOCK_ROWS, len(texts), _BLOCK_ROWS)
        )
        return np.concatenate([self.vote(block) for block in blocks])


def train_quality(
    docs: DataFrame, labels: DataFrame, options: QualityOptions = QualityOptions()
) -> QualityModel:
    """Train on documents whose ``labels.quality`` is 0 or 1, limited by ``options.sample``."""
    sample = labelled_sample(docs, labels, "quality", options.sample)
    return QualityModel(*fit_on_executor(sample, partial(fit, options=options)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the weighted fraction of neighbours labelled 1.

    All labelled documents tied with the k-th neighbour are included. Null and empty texts score 0,
    as do texts similar to no labelled document and all texts if the model has no labels. The score
    depends only on the full text, so other columns are ignored and duplicate rows are each scored.
    Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(QualityModel(*broadcast_model.value).score(texts))

    return docs.select(
        "doc_id", F.arrow_udf(score_texts, "double")(text_or_empty()).alias("score")
    )


def fit(sample: Sample, options: QualityOptions = QualityOptions()) -> QualityModel:
    """Compute the latent space from the term Gram matrix and project the sample into it."""
    empty_matrix = np.zeros((0, WORD_BUCKETS + FORM_BUCKETS), np.float32)
    tfidf = np.concatenate(
        [empty_matrix, *map(term_frequencies, iter_text_chunks(sample.texts))]
    )
    idf = 1 + np.log((1 + len(tfidf)) / (1 + np.count_nonzero(tfidf, axis=0)))
    tfidf *= idf
    _normalize_rows(tfidf)
    singular_vectors = np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[
        :, -options.dimensions :
    ]
    projection = (idf[:, None] * singular_vectors).astype(np.float32)
    vectors = _normalize_rows(tfidf @ singular_vectors)
    return QualityModel(projection, vectors, sample.labels, options.neighbours)


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return log-scaled word counts and raw word-shape counts for each text.

    A word's shape is its set of character classes, or a marker if it repeats the previous word.
    Each of the two feature blocks is L2-normalized.
    """
    words = split_words(texts)
    text_idx = group_indices(np.diff(words.offsets))
    data, offsets = utf8_buffers(words.vocabulary)
    shapes = np.bitwise_or.reduceat(_BYTE_CLASS_BITS[data], offsets[:-1])
    is_repeat = ~(run_starts(words.codes) | run_starts(text_idx))

    def count_by_bucket(hashes: np.ndarray, bucket_count: int) -> np.ndarray:
        flat_idx = text_idx * bucket_count + (hashes % bucket_count).view(np.int64)
        counts = np.bincount(flat_idx, minlength=len(texts) * bucket_count)
        return counts.reshape(-1, bucket_count).astype(np.float32)

    word_counts = count_by_bucket(
        hash_strings(pc.utf8_lower(words.vocabulary))[words.codes], WORD_BUCKETS
    )
    shape_counts = count_by_bucket(
        hash_integers(np.where(is_repeat, _REPEAT_MARKER, shapes[words.codes])),
        FORM_BUCKETS,
    )
    return np.hstack(
        [_normalize_rows(np.log1p(word_counts)), _normalize_rows(shape_counts)]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in place, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)
