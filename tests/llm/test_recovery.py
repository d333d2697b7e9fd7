"""Test that results are unchanged when partial shuffle loss mixes output from original and retried tasks."""

import random

import pytest

from tallyfold.llm.chat import expand_conversations
from tallyfold.llm.packing import pack_documents
from tallyfold.llm.search import top_k_search
from tallyfold.llm.seed_extend import remove_repeated_words
from tallyfold.llm.suffix_dedup import remove_earlier_bytes
from tests.llm.made_up import make_documents_df, make_edge_case_documents, generate_text
from tests.support import LARGE_TABLE_CONF, create_df, settings


def corpus(spark):
    shared_passage_rows = [
        (
            100 + n,
            f"{generate_text(n, 20)} {generate_text(f'passage {n % 4}', 40)} {generate_text(-n, n)}",
        )
        for n in range(24)
    ]
    return make_documents_df(spark, make_edge_case_documents() + shared_passage_rows)


def earlier_bytes(spark):
    return remove_earlier_bytes(corpus(spark), block_bytes=2000)


def repeated_words(spark):
    return remove_repeated_words(corpus(spark), block_bytes=2000)


def packed_pieces(spark):
    return pack_documents(corpus(spark), capacity=64)


def nearest_vectors(spark):
    rows = [(n, random.Random(n).choices(range(-2, 3), k=4)) for n in range(60)]
    vectors_df = create_df(spark, "vec_id bigint, vector array<bigint>", rows)
    return top_k_search(vectors_df, vectors_df, k=3, shard_vectors=16, block_queries=32)


def chat_examples(spark):
    # The conversations are synthetic test data.
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], generate_text(turn, 5))
        for conv_id in range(6)
        for turn in range(4 * conv_id)
    ]
    turns_df = create_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    return expand_conversations(turns_df, expansion_per_task=2000)


class ShuffleOutputs:
    """Count and unregister the map outputs of shuffles started after this object is created."""

    def __init__(self, spark):
        context = spark.sparkContext._jsc.sc()
        self._context = context
        self._tracker = context.env().mapOutputTracker()
        self._first = context.newShuffleId()

    def count(self):
        return sum(map(self._tracker.getNumAvailableOutputs, self._shuffles()))

    def lose_every_other(self):
        shuffle_server_id = self._context.env().blockManager().shuffleServerId()
        for shuffle_id in self._shuffles():
            for map_index in range(
                0, self._tracker.getNumAvailableOutputs(shuffle_id), 2
            ):
                self._tracker.unregisterMapOutput(
                    shuffle_id, map_index, shuffle_server_id
                )

    def _shuffles(self):
        return range(self._first, self._context.newShuffleId())


@pytest.mark.parametrize(
    "operator",
    [earlier_bytes, repeated_words, packed_pieces, nearest_vectors, chat_examples],
)
def test_recomputing_lost_shuffle_output_gives_same_result(spark, operator):
    # Disable shuffle file cleanup, otherwise the second run would recompute everything from scratch.
    with settings(
        spark,
        LARGE_TABLE_CONF
        | {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"},
    ):
        result_df = operator(spark)
        outputs = ShuffleOutputs(spark)
        baseline_rows = sorted(result_df.collect())
        initial_count = outputs.count()
        outputs.lose_every_other()
        remaining_count = outputs.count()
        assert sorted(result_df.collect()) == baseline_rows != []
        assert 0 < remaining_count < outputs.count() == initial_count
