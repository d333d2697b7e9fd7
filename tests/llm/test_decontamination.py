import random
import re
from fractions import Fraction

import pytest

from tallyfold.llm.decontamination import (
    drop_contaminated,
    find_contaminated_pairs,
    flag_contaminated,
)
from tests.llm.made_up import (
    make_documents_df,
    replace_words,
    normalize_rows,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    get_executed_plan,
    create_df,
    settings,
)

# The benchmark items in this file are synthetic test data.
BENCHMARK_ITEMS = [
    *(
        (n, generate_text(f"item {n}", size))
        for n, size in enumerate([3, 5, 6, 9, 14, 20, 21, 37, 70, 400])
    ),
    (20, None),
    (21, "?!"),
    (4, generate_text("item 4", 14)),
    (None, generate_text("no item id", 12)),
]


def make_benchmark_df(spark, rows=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", rows)
    )


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_matches(rows, threshold):
    items = [(item_id, shingles(text)) for item_id, text in set(BENCHMARK_ITEMS)]
    for doc_id, text in set(normalize_rows(rows)):
        doc_shingles = shingles(text)
        for item_id, item_shingles in items:
            if item_shingles and len(doc_shingles & item_shingles) >= threshold * len(
                item_shingles
            ):
                yield doc_id, item_id, len(doc_shingles & item_shingles) / len(
                    item_shingles
                )


@pytest.mark.parametrize(
    "threshold, conditions", [("0.8", {}), ("0.5", LARGE_TABLE_CONF)]
)
def test_matches_brute_force_for_full_truncated_and_edited_items(
    spark, threshold, conditions
):
    rng = random.Random(1)
    rows = make_edge_case_documents()
    for n in range(240):
        words = rng.choice(BENCHMARK_ITEMS[:10] + BENCHMARK_ITEMS[-1:])[1].split()
        excerpt = replace_words(
            " ".join(words[: round(len(words) * rng.uniform(0.5, 1.2))]),
            rng.randrange(2 * len(words)),
        )
        rows.append(
            (
                100 + n,
                f"{generate_text(n, rng.choice([0, 50]))} {excerpt} {generate_text(-n, rng.choice([0, 300]))}",
            )
        )
    rows.append(
        (
            50,
            f"{generate_text('long', 40_000)} {BENCHMARK_ITEMS[3][1].upper().replace(' ', ', ')}",
        )
    )
    expected = list(brute_force_matches(rows, Fraction(threshold)))
    assert (50, 3, 1.0) in expected and any(
        containment < 1 for *_, containment in expected
    )
    with settings(spark, conditions):
        pairs_df = find_contaminated_pairs(
            make_documents_df(spark, rows),
            make_benchmark_df(spark),
            threshold=float(threshold),
        )
        assert_same_rows(pairs_df.drop("text_hash"), expected)


def test_flags_rows_independently_without_python_udfs(spark, capsys):
    contaminated_text = f"before {BENCHMARK_ITEMS[4][1]} after"
    docs_df = make_documents_df(
        spark,
        [
            (1, contaminated_text),
            (1, contaminated_text),
            (1, "clean"),
            (2, None),
            (None, contaminated_text),
        ],
    )
    flagged_df = flag_contaminated(docs_df, make_benchmark_df(spark))
    assert_same_rows(
        flagged_df,
        [(1, True, 1, 1.0), (1, True, 1, 1.0), (1, False, 0, 0.0), (2, False, 0, 0.0)],
    )
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(flagged_df, capsys))
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark))
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), [(1, "clean"), (2, None)])


def test_empty_inputs(spark):
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    assert_same_rows(
        flag_contaminated(
            make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [])
        ),
        [(1, False, 0, 0.0)],
    )
