import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.operators import ordered_merges
from tallyfold.operators.task_code import apply_merges_in_order
from tests.support import create_df


def merge_sequentially(requests, claims):
    """Map each survivor to the (request_id, source) pairs merged into it, in conflict precedence order."""
    claims_by_holder = defaultdict(set)
    merges_by_survivor = defaultdict(list)
    merged_ids = set()
    for holder, claim in claims:
        claims_by_holder[holder].add(claim)
    for request_id, source, target in sorted(requests):
        if (
            not {source, target} & merged_ids
            and not claims_by_holder[source] & claims_by_holder[target]
        ):
            claims_by_holder[target] |= claims_by_holder[source]
            merges_by_survivor[target] += [
                (request_id, source),
                *merges_by_survivor.pop(source, []),
            ]
            merged_ids.add(source)
    return merges_by_survivor


def group_by_survivor(merges):
    merges_by_survivor = defaultdict(list)
    for request_id, source, survivor, _ in sorted(merges, key=lambda row: row[3]):
        merges_by_survivor[survivor].append((request_id, source))
    return merges_by_survivor


@pytest.fixture
def group_sizes(monkeypatch):
    """Record the row count of the largest component in each call to `_fold`."""
    sizes, original = [], ordered_merges._fold

    def spy(work_df, previous):
        sizes.append(
            max(
                (size for _, size in work_df.groupBy("component").count().collect()),
                default=0,
            )
        )
        return original(work_df, previous)

    monkeypatch.setattr(ordered_merges, "_fold", spy)
    return sizes


def assert_matches_sequential_merge(spark, requests, claims, **limits):
    merges_df = ordered_merges.merge_in_order(
        create_df(spark, "request_id bigint, from_id bigint, to_id bigint", requests),
        create_df(spark, "holder bigint, claim bigint", claims),
        **limits,
    )
    assert group_by_survivor(merges_df.collect()) == merge_sequentially(
        requests, claims
    )


@settings(database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 11), min_size=2, max_size=2, unique=True), max_size=25
    ),
    st.sets(st.tuples(st.integers(0, 11), st.integers(0, 9)), max_size=12),
)
def test_apply_merges_in_order_matches_sequential_merge(edges, claims):
    requests = [(request_id, *edge) for request_id, edge in enumerate(edges)]
    rows = [(None, holder, None, claim) for holder, claim in claims] + [
        (*request, None) for request in requests
    ]
    assert group_by_survivor(apply_merges_in_order(rows)) == merge_sequentially(
        requests, claims
    )


def test_hub_requests_are_resolved_in_separate_groups_in_one_pass(spark, group_sizes):
    requests = [(source, source, 0) for source in range(1, 301)] + [
        (-n, 1000 + n, n) for n in range(1, 40)
    ]
    claims = [
        (person_id, person_id % 140) for person_id in (*range(301), *range(1001, 1040))
    ]
    assert_matches_sequential_merge(
        spark, requests, claims, max_group_rows=60, min_hub_calls=20
    )
    assert len(group_sizes) == 1 and group_sizes[0] <= 60


@pytest.mark.parametrize(
    "clashes_with, passes", [("the hub", 1), ("an early caller", 3), ("nobody", 5)]
)
def test_hub_that_is_also_a_source_resolves_in_few_passes(
    spark, group_sizes, clashes_with, passes
):
    requests = [(10 * source, source, 0) for source in range(1, 2001)]
    num_outgoing = (
        1 if clashes_with == "nobody" else 8 if clashes_with == "the hub" else 2
    )
    requests += [(1005 + 2000 * n, 0, 5000 + n) for n in range(num_outgoing)]
    holder = {"the hub": 0, "an early caller": 7, "nobody": 9999}[clashes_with]
    claims = [(holder, 1), *((5000 + n, 1) for n in range(num_outgoing))]
    assert_matches_sequential_merge(
        spark, requests, claims, max_group_rows=60, min_hub_calls=20
    )
    assert len(group_sizes) == passes and max(group_sizes) <= 60


def test_oversized_component_is_bisected(spark, group_sizes):
    rng = random.Random(8)
    edges = [
        rng.sample(range(90), 2) if rng.random() < 2 / 3 else (rng.randrange(1, 90), 0)
        for _ in range(160)
    ]
    requests = [(2**60 + i, *edge) for i, edge in enumerate(edges)]
    claims = {(rng.randrange(90), rng.randrange(50)) for _ in range(90)}
    assert_matches_sequential_merge(
        spark, requests, claims, max_group_rows=40, min_hub_calls=4
    )
    assert len(group_sizes) > 1 and max(group_sizes) <= 40


def test_chain_propagates_claims_and_precedence_across_splits(spark, group_sizes):
    requests = [(step, step, step + 1) for step in range(60)]
    assert_matches_sequential_merge(
        spark, requests, [(0, 7), (55, 7)], max_group_rows=35
    )
    assert len(group_sizes) > 1
