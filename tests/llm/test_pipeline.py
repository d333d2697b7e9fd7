import numpy as np
import pytest

import corpus_pipeline
from tallyfold.session import materialize_as_table
from tests.llm.made_up import (
    replace_words,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# The benchmark item and the corrupted text below are synthetic test data.
ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)


def make_corrupted_text(seed):
    return " ".join(f"{word}$$$" for word in generate_text(seed, 70).split())


def write_corpus(spark, corpus_dir, rows, label_rows):
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in rows
        ],
    )
    with_conflicting_columns(docs_df).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, "doc_id bigint, quality int", label_rows).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(spark, "item_id bigint, text string", [(1, ITEM)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stage_results(spark, tmp_path_factory):
    rows = make_edge_case_documents() + [
        (100 + n, make_corrupted_text(n) if n % 2 else generate_text(n, 70))
        for n in range(60)
    ]
    rows += [
        (200, generate_text("original", 200)),
        (201, replace_words(generate_text("original", 200), 100)),
        (202, f"{generate_text('a', 60)}\n{PASSAGE}"),
        (203, f"{generate_text('b', 60)} {PASSAGE}"),
        (204, f"{generate_text('c', 60)} {ITEM} {generate_text('d', 60)}"),
        (205, generate_text("long", 30_000)),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        rows,
        [(100 + n, 1 - n % 2) for n in range(50)],
    )
    results = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_as_table(stage(spark, results[-1], corpus_dir)))
    return results


def test_each_stage_drops_only_expected_documents(stage_results):
    ids_by_stage = [
        {row.doc_id for row in stage_df.collect()} for stage_df in stage_results
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [
        {None, *range(101, 160, 2)},
        {4, 7, 2**62, 201},
        set(),
        {204},
        set(),
    ]


def test_all_stages_except_last_preserve_schema(stage_results):
    assert all(
        stage_df.dtypes == stage_results[0].dtypes for stage_df in stage_results[:-1]
    )


def test_duplicate_passage_is_excluded_from_packed_token_ids(stage_results):
    trimmed_text = generate_text("b", 60) + " "
    assert stage_results[3].filter("doc_id = 203").select(
        "text", "n_chars"
    ).first() == (trimmed_text, len(trimmed_text))
    (piece,) = stage_results[-1].filter("doc_id = 203").collect()
    assert np.frombuffer(piece.ids, "<u4").tolist() == reference_token_ids(trimmed_text)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
