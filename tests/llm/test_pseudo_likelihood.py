import math
import random
from collections import Counter

import numpy as np
import pytest

from tallyfold.llm.pseudo_likelihood import score_documents, train_masked_model
from tallyfold.llm.window_network import (
    PADDING_TOKEN,
    VOCABULARY_SIZE,
    WindowNetwork,
    initial_state,
    build_context_windows,
)
from tests.llm.made_up import (
    make_documents_df,
    normalize_rows,
    make_edge_case_documents,
    generate_text,
)


def train_test_network(tokens, offsets):
    network = WindowNetwork(
        initial_state(), np.bincount(tokens, minlength=VOCABULARY_SIZE).astype(float)
    )
    for _ in range(100):
        network.train(build_context_windows(tokens, offsets))
    return network


def make_common_word_text(repetitions):
    """Return a text with enough distinct synthetic words to fill the network's output vocabulary."""
    return " ".join([f"common{n}" for n in range(VOCABULARY_SIZE - 1)] * repetitions)


def test_context_windows_are_padded_at_document_boundaries():
    pad = PADDING_TOKEN
    assert build_context_windows(
        np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4])
    ).tolist() == [
        [pad, pad, 1, 2, 3],
        [pad, 1, 2, 3, pad],
        [1, 2, 3, pad, pad],
        [pad, pad, 4, pad, pad],
    ]


def test_predicts_from_left_or_right_context_and_probabilities_sum_to_one():
    first_tokens = np.random.default_rng(0).integers(1, 21, 300)
    tokens = np.column_stack([first_tokens, 997 * first_tokens]).ravel()
    offsets = np.arange(0, 601, 2)
    network = train_test_network(tokens, offsets)
    right_context_prob, left_context_prob = (
        np.exp(network.log_probabilities(build_context_windows(tokens, offsets)))
        .reshape(-1, 2)
        .mean(axis=0)
    )
    assert right_context_prob > 0.9 and left_context_prob > 0.9

    candidate_windows = np.tile([5, 9, 0, 997, PADDING_TOKEN], (VOCABULARY_SIZE, 1))
    candidate_windows[:, 2] = np.arange(VOCABULARY_SIZE)
    assert np.exp(network.log_probabilities(candidate_windows)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_masked_token_does_not_leak_into_input():
    train_tokens, held_out_tokens = np.random.default_rng(1).integers(0, 8, (2, 1000))
    network = train_test_network(train_tokens, np.array([0, 1000]))
    assert (
        network.log_probabilities(
            build_context_windows(held_out_tokens, np.array([0, 1000]))
        ).mean()
        < math.log(1 / 8) + 0.02
    )


def test_untrained_model_scores_by_unigram_frequency(spark):
    model = train_masked_model(
        make_documents_df(spark, [(1, "a A b"), (2, "a")]), epochs=0
    )
    (row,) = score_documents(
        make_documents_df(spark, [(3, "a b unseen")]), model
    ).collect()
    assert row.log_likelihood == pytest.approx(
        math.log(3 / 5 * 1 / 5 * 1 / 5), rel=1e-5
    )
    assert row.pseudo_perplexity == pytest.approx((125 / 3) ** (1 / 3), rel=1e-5)


def test_rare_words_are_scored_by_individual_frequency(spark):
    corpus = [make_common_word_text(5), "once twice Twice", "often often often often"]
    model = train_masked_model(
        make_documents_df(spark, list(enumerate(corpus))), epochs=0
    )
    word_counts = Counter(" ".join(corpus).lower().split()) + Counter(["unseen"])
    rows = [
        (1, "once"),
        (2, "twice"),
        (2, "often"),
        (2, "often"),
        (3, "unseen"),
        (4, "common7"),
        (5, ""),
    ]
    rows.append((6, "often common7 twice OFTEN unseen"))
    expected = [
        (
            doc_id,
            sum(
                math.log(word_counts[word] / word_counts.total())
                for word in text.lower().split()
            ),
        )
        for doc_id, text in rows
    ]
    scored_rows = sorted(
        score_documents(make_documents_df(spark, rows), model)
        .select("doc_id", "log_likelihood")
        .collect()
    )
    assert np.array(scored_rows) == pytest.approx(np.array(expected), rel=1e-5)


def test_model_distinguishes_rare_context_words(spark):
    bigrams = [
        f"{prefix}{n} {word}"
        for n in range(300)
        for prefix, word in (("dawn", "east"), ("dusk", "west"))
    ]
    docs_df = make_documents_df(
        spark, list(enumerate([make_common_word_text(4), *bigrams * 3]))
    ).coalesce(1)
    model = train_masked_model(docs_df, epochs=6, averagings=1)
    rows = [
        (doc_id, f"{prefix}{n} east")
        for n in range(300)
        for doc_id, prefix in enumerate(["dawn", "dusk"])
    ]
    mean_scores = dict(
        score_documents(make_documents_df(spark, rows), model)
        .groupBy("doc_id")
        .avg("log_likelihood")
        .collect()
    )
    assert mean_scores[0] > mean_scores[1] + 1


def test_held_out_texts_have_lower_perplexity_than_shuffled_versions(spark):
    rng = random.Random(0)
    phrases = [generate_text(n, 6) for n in range(30)]
    texts = [" ".join(rng.choices(phrases, k=40)) for _ in range(820)]
    model = train_masked_model(make_documents_df(spark, list(enumerate(texts[20:]))))
    held_out = [(2 * n, text) for n, text in enumerate(texts[:20])]
    held_out += [
        (doc_id + 1, " ".join(rng.sample(text.split(), 240)))
        for doc_id, text in held_out
    ]
    scored_df = score_documents(make_documents_df(spark, held_out), model)
    perplexity = dict(scored_df.select("doc_id", "pseudo_perplexity").collect())
    assert all(10 * perplexity[2 * n] < perplexity[2 * n + 1] for n in range(20))


def test_scores_edge_case_and_long_documents(spark):
    rows = [
        *make_edge_case_documents(),
        (50, " ".join([generate_text("long", 1000)] * 400)),
    ]
    docs_df = make_documents_df(spark, rows)
    scored_rows = score_documents(
        docs_df, train_masked_model(docs_df, averagings=1)
    ).collect()
    expected = [
        (doc_id, len(text.encode().split())) for doc_id, text in normalize_rows(rows)
    ]
    assert sorted((row.doc_id, row.n_tokens) for row in scored_rows) == sorted(expected)
    for row in scored_rows:
        assert (
            -math.inf < row.log_likelihood < 0 if row.n_tokens else row[2:] == (0, None)
        )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        score_documents(docs_df, train_masked_model(docs_df, averagings=1)).collect()
        == []
    )
