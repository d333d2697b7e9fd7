import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm import jaccard_join
from tallyfold.llm.arrays import lengths_to_offsets
from tallyfold.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from tallyfold.llm.set_trie import build_trie, find_similar_pairs
from tests import support
from tests.llm import brute_force
from tests.llm.brute_force import is_similar
from tests.llm.made_up import (
    make_documents_df,
    replace_words,
    make_edge_case_documents,
    generate_text,
)


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.sampled_from([1, 30]),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_find_similar_pairs_matches_brute_force(base_sets, scale, threshold):
    sets = [
        {element * scale + offset for element in base_set for offset in range(scale)}
        for base_set in base_sets
    ]
    sizes = np.array([len(members) for members in sets])
    pairs, _ = find_similar_pairs(
        np.concatenate([sorted(members) for members in sets]),
        lengths_to_offsets(sizes),
        sizes,
        threshold,
    )
    expected = [
        [i, j]
        for i, j in combinations(range(len(sets)), 2)
        if is_similar(sets[i], sets[j], threshold)
    ]
    assert sorted(map(sorted, pairs.T.tolist())) == expected


def test_trie_merges_common_prefixes():
    root = build_trie(
        [np.array(path) for path in ([1, 2, 3], [1, 2, 3, 7], [1, 2, 5, 6, 8])],
        np.array([4, 4, 5]),
    )
    assert (root.edge.tolist(), root.smallest, root.longest_rest) == ([1, 2], 4, 3)
    assert sorted(
        (child.edge.tolist(), len(child.children)) for child in root.children
    ) == [([3], 2), ([5, 6, 8], 0)]


def test_components_handle_edge_cases_transitive_links_and_threshold_boundary(spark):
    chain_text = generate_text("chain", 200)
    long_text = generate_text("long", 40_000)
    words = generate_text("edge", 23).split()
    rows = [
        *make_edge_case_documents(),
        (20, long_text),
        (21, replace_words(long_text, 5, 20_000).replace("ba", "BA")),
    ]
    rows += [
        (60 - n, replace_words(chain_text, *range(0, 20 * n, 10))) for n in range(10)
    ]
    # Sharing 17 of 20 shingles gives a Jaccard similarity of exactly 0.85; 16 of 19 is just below the threshold.
    rows += [(70, " ".join(words)), (71, " ".join(words[:20]))]
    rows += [(72, " ".join(words[::-1][:22])), (73, " ".join(words[::-1][:19]))]
    expected = brute_force.find_components(rows, 4, Fraction(85, 100))
    assert {(71, 17, 70), (73, 16, 73), (60, 197, 51), (4, 1, 3), (1, 0, 1)} <= set(
        expected
    )
    support.assert_same_rows(
        jaccard_components(make_documents_df(spark, rows), 4, 0.85, block_bytes=20_000),
        expected,
    )


def test_tiling_preserves_all_links_in_partially_connected_group(spark):
    rng = random.Random(2)
    base_text = generate_text("crowd", 60)
    rows = [
        (
            n,
            replace_words(
                base_text, *rng.sample(range(3, 60, 4), rng.choice([2, 3, 4]))
            ),
        )
        for n in range(90)
    ]
    expected = brute_force.find_components(rows, 3, Fraction(85, 100))
    assert 10 < len({component for *_, component in expected}) < 80
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        support.assert_same_rows(
            jaccard_components(make_documents_df(spark, rows), 3, 0.85, tile_sets=8),
            expected,
        )

    rows += [(100, generate_text("pair", 60)), (101, generate_text("pair", 59))]
    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    exact_duplicate_links = [
        (first_id_by_text[text], doc_id, 1.0)
        for doc_id, text in rows
        if first_id_by_text[text] != doc_id
    ]
    near_duplicate_links = brute_force.links(
        zip(first_id_by_text.values(), first_id_by_text), 3, Fraction(85, 100)
    )
    support.assert_same_rows(
        jaccard_links(make_documents_df(spark, rows), 3, 0.85, tile_sets=30),
        [*exact_duplicate_links, *near_duplicate_links],
    )


def test_cell_fan_out_is_bounded_for_large_group_and_concatenated_document(
    spark, monkeypatch
):
    max_cell_counts = []
    original_join_cells = jaccard_join._join_cells

    def join_cells_spy(cells_df, *args):
        cell_counts_df = (
            cells_df.selectExpr("doc_id", "size(cells) AS n").groupBy("doc_id").sum("n")
        )
        max_cell_counts.append(max(count for _, count in cell_counts_df.collect()))
        return original_join_cells(cells_df, *args)

    monkeypatch.setattr(jaccard_join, "_join_cells", join_cells_spy)
    rows = [(n, f"{generate_text('hot', 80)} tail{n}") for n in range(400)] + [
        (500 + n, generate_text(n, 80)) for n in range(50)
    ]
    rows.append((550, " ".join(text for _, text in rows[400:])))
    components = jaccard_components(
        make_documents_df(spark, rows), tile_sets=20
    ).collect()
    assert {row.component_id for row in components} == {0, *range(500, 551)}
    assert sum(max_cell_counts) <= 3


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_schema(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -3,
        0,
        1,
        2,
        3,
        5,
        6,
        8,
        9,
        10,
    ]


def test_empty_input_returns_no_rows_and_zero_threshold_raises(spark):
    assert jaccard_components(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(make_documents_df(spark, []), threshold=0)
