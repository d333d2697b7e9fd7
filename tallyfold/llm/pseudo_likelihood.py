"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

Each word of a text is masked in turn and predicted from its left and right context by a `WindowNetwork`. The network
is trained on every word of the corpus: each task trains a replica on its partition, and the replicas are averaged.

The network predicts common words directly. Rare words are predicted in two steps: the network gives the
probability of the rare-word class, which is multiplied by the word's relative frequency within that class. The
word count table grows with the corpus, so it is joined to the documents and never collected to the driver.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    offsets_to_row_indices,
    split_batches_by_size,
)
from tallyfold.llm.corpus import select_document_texts
from tallyfold.llm.window_network import (
    PADDING_TOKEN,
    STATE_SIZE,
    VOCABULARY_SIZE,
    WindowNetwork,
    hash_oov_tokens,
    initial_state,
    build_context_windows,
)
from tallyfold.llm.words import split_words
from tallyfold.session import materialize_as_table

_WINDOWS_PER_STEP = 1024
_WORD_COUNT_BUFFER_SIZE = 2**20
_SLICE_BOUNDS = np.append(np.arange(0, STATE_SIZE, 1024), STATE_SIZE)
_SLICE_SCHEMA = "slice bigint, n_words bigint, weighted binary"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, log_likelihood double, rare_words array<bigint>"
)


class MaskedLanguageModel(NamedTuple):
    """The vocabulary, word counts and network state of a masked language model.

    `counts` holds the number of occurrences (`uses`) of every word in the corpus, keyed by its hash (`word`).
    Token i + 1 is the common word with hash `words[i]`, and token 0 is the class of all other (rare) words.
    """

    counts: DataFrame
    words: np.ndarray
    frequencies: np.ndarray
    state: np.ndarray


def train_masked_model(
    docs: DataFrame, epochs: int = 1, averagings: int = 3
) -> MaskedLanguageModel:
    """Count all words after ASCII lowercasing, and train on each occurrence once per epoch.

    Each epoch splits the documents into `averagings` shards, and the tasks' networks are averaged after each shard.
    The weights therefore depend slightly on how the corpus is partitioned. Only the network is collected to the
    driver; the counts stay on shared storage. Edge cases are handled as in `score_documents`, and a corpus without
    words returns an untrained model.
    """
    texts = select_document_texts(docs)
    model = MaskedLanguageModel(*_build_vocabulary(texts), initial_state())
    shard_id = F.pmod(F.xxhash64("doc_id"), F.lit(averagings))
    for step in range(epochs * averagings):
        model = model._replace(
            state=_train_and_average(
                texts.filter(shard_id == step % averagings), model, step
            )
        )
    return model


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return each document's `doc_id`, `n_tokens`, total `log_likelihood` and per-word `pseudo_perplexity`.

    A word not seen in the training corpus is treated as a rare word with a count of 1. Null, empty or blank texts
    have a log-likelihood of 0 and a null perplexity, and long texts are not truncated. Identical texts get the same
    score, up to rounding. Duplicate rows are each scored, rows with a null id are dropped, empty input returns no
    rows, and other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.words, model.frequencies, model.state)
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, frequencies, state = broadcast_model.value
        network = WindowNetwork(state, frequencies)
        for batch in split_batches_by_size(batches):
            tokens, offsets, rare_words = _tokenize_texts(batch["text"], words)
            log_probs = np.concatenate(
                [
                    [],
                    *map(
                        network.log_probabilities,
                        _iter_minibatches(build_context_windows(tokens, offsets)),
                    ),
                ]
            )
            # Apply the denominator of each rare word's relative frequency. The numerator is joined in below.
            log_probs -= np.log(frequencies[0]) * (tokens > PADDING_TOKEN)
            log_likelihoods = np.bincount(
                offsets_to_row_indices(offsets), log_probs, batch.num_rows
            ).astype(np.float64)
            scores = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "log_likelihood": log_likelihoods,
            }
            yield pa.record_batch(scores | {"rare_words": rare_words})

    # `doc_id` may not be unique, so add a row id. Materializing keeps it stable and runs inference only once.
    with_row_ids = (
        select_document_texts(docs)
        .mapInArrow(score_batches, _SCORE_SCHEMA)
        .withColumn("row", F.monotonically_increasing_id())
    )
    predictions = materialize_as_table(with_row_ids)
    rare_word_counts = predictions.select(
        "row", F.explode("rare_words").alias("word")
    ).join(model.counts, "word")
    numerators = rare_word_counts.groupBy("row").agg(
        F.sum(F.log("uses")).alias("log_uses")
    )
    scored = predictions.join(numerators, "row", "left").selectExpr(
        "doc_id", "n_tokens", "log_likelihood + coalesce(log_uses, 0) AS log_likelihood"
    )
    return scored.selectExpr(
        "*", "exp(-try_divide(log_likelihood, n_tokens)) AS pseudo_perplexity"
    )


def _build_vocabulary(texts: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word bigint, uses bigint"
    )
    counts = materialize_as_table(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    common_words = (
        counts.orderBy(F.desc("uses"), "word").limit(VOCABULARY_SIZE - 1).toArrow()
    )
    (total_count,) = counts.selectExpr("coalesce(sum(uses), 0)").first()
    frequencies = np.zeros(VOCABULARY_SIZE)
    frequencies[1 : common_words.num_rows + 1] = common_words["uses"].to_numpy()
    # Add one to the rare-word count to reserve probability mass for unseen words.
    frequencies[0] = total_count - frequencies.sum() + 1
    return counts, common_words["word"].to_numpy(), frequencies


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> pa.RecordBatch:
        hashes, counts = map(np.concatenate, zip(*partial_counts))
        distinct_hashes, inverse_indices = np.unique(
            hashes.view(np.int64), return_inverse=True
        )
        return pa.record_batch(
            {
                "word": distinct_hashes,
                "uses": np.bincount(inverse_indices, counts).astype(np.int64),
            }
        )

    buffer = []
    for batch in split_batches_by_size(batches):
        words = split_words(batch["text"], lower=True)
        buffer.append((words.vocabulary_hashes(), np.bincount(words.codes)))
        if sum(len(hashes) for hashes, _ in buffer) >= _WORD_COUNT_BUFFER_SIZE:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _tokenize_texts(
    texts: pa.Array, common_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the flattened tokens, their per-text offsets, and the hashes of each text's rare words."""
    words = split_words(texts, lower=True)
    hashes = words.vocabulary_hashes().view(np.int64)
    vocab_indices = pc.index_in(hashes, pa.array(common_words)).fill_null(-1).to_numpy()
    tokens = np.where(
        vocab_indices < 0, hash_oov_tokens(hashes), vocab_indices + 1
    ).astype(np.uint16)[words.codes]
    rare_positions = np.flatnonzero(tokens > PADDING_TOKEN)
    rare_words = pa.ListArray.from_arrays(
        np.searchsorted(rare_positions, words.bounds),
        hashes[words.codes[rare_positions]],
    )
    return tokens, words.bounds, rare_words


def _iter_minibatches(windows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        windows[start : start + _WINDOWS_PER_STEP]
        for start in range(0, len(windows), _WINDOWS_PER_STEP)
    )


def _train_and_average(
    texts: DataFrame, model: MaskedLanguageModel, seed: int
) -> np.ndarray:
    """Train one replica per task and return their mean state, weighted by word count.

    The states are summed slice by slice on the executors.
    """
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (model.words, model.frequencies, model.state)
    )

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, frequencies, state = broadcast_model.value
        state = state.copy()
        rng = np.random.default_rng(seed)
        n_words = 0
        network = WindowNetwork(state, frequencies)
        for batch in split_batches_by_size(batches):
            tokens, offsets, _ = _tokenize_texts(batch["text"], words)
            windows = build_context_windows(tokens, offsets)
            for minibatch in _iter_minibatches(
                windows.take(rng.permutation(len(windows)), axis=0)
            ):
                network.train(minibatch)
            n_words += len(windows)
        if n_words:
            slice_ids = np.arange(len(_SLICE_BOUNDS) - 1)
            weighted_slices = to_binary_column(state * n_words, _SLICE_BOUNDS)
            yield pa.record_batch(
                {
                    "slice": slice_ids,
                    "n_words": np.full(len(slice_ids), n_words),
                    "weighted": weighted_slices,
                }
            )

    trained_slices = texts.select("text").mapInArrow(train_partition, _SLICE_SCHEMA)
    sums = (
        trained_slices.repartition("slice")
        .mapInArrow(_sum_slices, _SLICE_SCHEMA)
        .toArrow()
        .sort_by("slice")
    )
    broadcast_model.unpersist()
    return (
        flatten_binary_column(sums["weighted"], np.float32)[0]
        / sums["n_words"][0].as_py()
        if sums.num_rows
        else model.state
    )


def _sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for slice_id, n_words, weighted_slice in zip(*batch.to_pydict().values()):
            running_word_count, running_sum = sums.get(slice_id, (0, np.float64(0)))
            sums[slice_id] = running_word_count + n_words, running_sum + np.frombuffer(
                weighted_slice, np.float32
            )
    for slice_id, (n_words, weighted_slice) in sums.items():
        yield pa.record_batch(
            {
                "slice": [slice_id],
                "n_words": [n_words],
                "weighted": [weighted_slice.astype("f4").tobytes()],
            }
        )
