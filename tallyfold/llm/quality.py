"""Document quality classifier using similarity-weighted k-nearest neighbours in a latent semantic (LSA) space.

Each text is represented by hashed term features: words, word shapes, and repetition indicators.
Terms are weighted by corpus-wide IDF and projected onto the top singular vectors of the labelled
examples. The model size is bounded by `max_examples`, so it is broadcast and scoring needs no shuffle.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    mix64,
    offsets_to_row_indices,
    split_batches_by_size,
)
from tallyfold.llm.corpus import select_document_texts, text_or_empty
from tallyfold.llm.words import EncodedWords, split_words

MAX_EXAMPLES = 10_000
DIMENSIONS = 32
NEIGHBOURS = 15
ACCEPTED_SCORE = 0.3

# Byte classes for word shape features; all other bytes share one extra class. Non-ASCII bytes count as lower case.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
)
_N_CLASSES = len(_BYTE_CLASSES) + 1
_WORD_LENGTH_BINS = (2, 4, 7, 12)
_WORD_TERMS = 256
_SHAPE_TERMS = _N_CLASSES**2 * (len(_WORD_LENGTH_BINS) + 1)
_REPEAT_TERMS, _SIZE_TERMS = 4, 7
N_TERMS = _WORD_TERMS + _SHAPE_TERMS + _REPEAT_TERMS + _SIZE_TERMS

_TEXTS_PER_BATCH = 4096
_TEXTS_PER_MATMUL = 64


class QualityModel(NamedTuple):
    """The term-to-latent projection matrix, the training examples as latent unit vectors, and their labels in [0, 1]."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit the model on the documents labelled 0 or 1 in `labels` (doc_id, quality).

    IDF weights are computed over all documents. At most `max_examples` labelled documents are sampled by id
    hash, and only those are collected to the driver. Null and other labels are ignored, multiple labels for an id
    are averaged, and rows with the same id count as one example. Rows with a null id are dropped, an empty
    table yields a model with no examples, and other columns are ignored.
    """
    texts = select_document_texts(docs)
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sampled_labels = (
        mean_labels.join(texts.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    sample = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .mapInArrow(_featurize_examples, "doc_id bigint, label double, terms binary")
        .groupBy("doc_id", "label")
        .agg(F.min("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    term_freqs = flatten_binary_column(sample["terms"], np.float32)[0].reshape(
        -1, N_TERMS
    )
    idf = _compute_idf(texts)
    tfidf = _normalize_rows(term_freqs * idf)
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = (
        idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(term_freqs))]
    )
    return QualityModel(
        projection, _normalize_rows(term_freqs @ projection), sample["label"].to_numpy()
    )


def quality_score(
    spark: SparkSession, model: QualityModel, neighbours: int = NEIGHBOURS
) -> Column:
    """Return a column that scores `text` in [0, 1] as the cosine-weighted mean label of its nearest examples.

    The score depends only on the text, which is never truncated, so duplicate rows get the same score. Examples
    tied with the k-th neighbour are all included. Null text is scored as the empty string. A text with no similar
    example gets the mean training label, and a model with no examples scores every text 0.5.
    """
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    def score(texts: pa.Array) -> pa.Array:
        projection, examples, labels = broadcast_model.value
        batches = _limit_batch_size([pa.record_batch({"text": texts})])
        vector_batches = (
            _normalize_rows(compute_term_frequencies(batch["text"]) @ projection)
            for batch in batches
        )
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        predict_knn(vectors, examples, labels, neighbours)
                        for vectors in vector_batches
                    ),
                ]
            )
        )

    return F.arrow_udf(score, "double")(text_or_empty())


def predict_knn(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of each unit vector's nearest examples, using batched brute-force search."""
    scores = np.full(len(vectors), labels.mean() if len(labels) else 0.5)
    neighbours = min(neighbours, len(labels))
    for start in range(0, len(vectors) if neighbours else 0, _TEXTS_PER_MATMUL):
        cosines = vectors[start : start + _TEXTS_PER_MATMUL] @ examples.T
        # The tolerance keeps identical examples tied despite floating-point error in the matrix product.
        cutoffs = np.maximum(
            np.partition(cosines, -neighbours)[:, -neighbours, None] - 1e-12, 1e-12
        )
        rows, neighbour_indices = np.divmod(
            np.flatnonzero(cosines >= cutoffs), len(labels)
        )
        weight_sums = np.bincount(rows, cosines[rows, neighbour_indices], len(cosines))
        weighted_label_sums = np.bincount(
            rows,
            cosines[rows, neighbour_indices] * labels[neighbour_indices],
            len(cosines),
        )
        np.divide(
            weighted_label_sums,
            weight_sums,
            out=scores[start : start + len(cosines)],
            where=weight_sums > 0,
        )
    return scores


def compute_term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a matrix of square-root-scaled term counts, with one row per text."""
    words = split_words(texts)
    rows = offsets_to_row_indices(words.bounds)
    hashes = words.hashes()
    feature_groups = (
        (rows, (hashes % _WORD_TERMS).astype(np.int64), _WORD_TERMS),
        (rows, _word_shape_features(words), _SHAPE_TERMS),
        (rows, _repetition_features(rows, hashes), _REPEAT_TERMS),
        (
            np.arange(len(texts)),
            np.minimum(np.frexp(np.diff(words.bounds))[1], _SIZE_TERMS - 1),
            _SIZE_TERMS,
        ),
    )
    counts = [
        np.bincount(row * size + term, None, len(texts) * size).reshape(-1, size)
        for row, term, size in feature_groups
    ]
    return np.sqrt(np.hstack(counts), dtype=np.float32)


def _word_shape_features(words: EncodedWords) -> np.ndarray:
    """Encode each word's first byte class, last byte class and length bin as a single feature index."""
    byte_class = np.full(256, len(_BYTE_CLASSES))
    for class_id, members in enumerate(_BYTE_CLASSES):
        byte_class[list(members)] = class_id
    data, offsets = flatten_binary_column(words.vocabulary)
    class_pairs = (
        byte_class[data[offsets[:-1]]] * _N_CLASSES + byte_class[data[offsets[1:] - 1]]
    )
    return (
        np.searchsorted(_WORD_LENGTH_BINS, np.diff(offsets), side="right")
        * _N_CLASSES**2
        + class_pairs
    )[words.codes]


def _repetition_features(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Encode each word as 1 if it equals the previous word, plus 2 for all but one occurrence of that bigram in its text."""
    salted_hashes = mix64(hashes + rows.view(np.uint64))
    previous_hashes = np.where(
        np.diff(rows, prepend=-1) == 0, np.roll(salted_hashes, 1), 0
    )
    bigram_hashes = mix64(previous_hashes) + salted_hashes
    order = np.argsort(bigram_hashes)
    is_duplicate_bigram = np.zeros(len(bigram_hashes), bool)
    is_duplicate_bigram[order[1:]] = np.diff(bigram_hashes[order]) == 0
    return (salted_hashes == previous_hashes) + 2 * is_duplicate_bigram


def _limit_batch_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        yield from (
            batch.slice(start, _TEXTS_PER_BATCH)
            for start in range(0, batch.num_rows, _TEXTS_PER_BATCH)
        )


def _featurize_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _limit_batch_size(batches):
        terms = to_binary_column(
            compute_term_frequencies(batch["text"]).ravel(),
            np.arange(batch.num_rows + 1) * N_TERMS,
        )
        yield batch.select(["doc_id", "label"]).append_column("terms", terms)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(N_TERMS, np.int64)
    for batch in _limit_batch_size(batches):
        doc_freqs += np.count_nonzero(compute_term_frequencies(batch["text"]), axis=0)
    yield pa.record_batch({"term": np.arange(N_TERMS), "holders": doc_freqs})


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all documents."""
    partial_counts = texts.select("text").mapInArrow(
        _count_document_frequencies, "term bigint, holders bigint"
    )
    doc_freqs = np.zeros(N_TERMS)
    for term, count in partial_counts.groupBy("term").sum("holders").collect():
        doc_freqs[term] = count
    # Every text has exactly one size term, so their frequencies sum to the document count.
    return 1 + np.log((1 + doc_freqs[-_SIZE_TERMS:].sum()) / (1 + doc_freqs))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
