import random
from datetime import date, timedelta

from tallyfold.operators.intervals import count_overlaps, sum_into_periods
from tests.support import assert_same_rows, create_df


def day(offset):
    return None if offset is None else date(2022, 1, 1) + timedelta(offset)


def test_count_overlaps_matches_pairwise_comparison(spark):
    rng = random.Random(4)
    starts = [(rng.randrange(3), rng.randrange(30)) for _ in range(60)]
    periods = [
        (owner, day(start), day(rng.choice([None, start, start + 3])))
        for owner, start in starts
    ]

    def overlaps(left, right):
        return (
            left[0] == right[0]
            and left[1] <= (right[2] or date.max)
            and right[1] <= (left[2] or date.max)
        )

    counts_df = count_overlaps(
        create_df(spark, "owner int, first date, last date", periods),
        "first",
        "last",
        {"n": "owner"},
    )
    assert_same_rows(
        counts_df,
        [
            (*period, sum(overlaps(period, other) for other in periods) - 1)
            for period in periods
        ],
    )


def test_period_ends_at_next_start_or_after_max_days(spark):
    periods = create_df(
        spark, "owner int, start date", [(1, day(0)), (1, day(4)), (2, day(0))]
    )
    event_rows = [
        (1, -1, 1),
        (1, 0, 2),
        (1, 3, 4),
        (1, 4, 8),
        (1, 13, 16),
        (1, 14, 32),
        (None, 1, 64),
        (3, 1, 128),
    ]
    events = create_df(
        spark,
        "owner int, on date, amount int",
        [(owner, day(offset), amount) for owner, offset, amount in event_rows],
    )
    sums = sum_into_periods(
        periods, events, "owner", "start", "on", ["amount"], max_days=10
    )
    assert_same_rows(sums, [(1, day(0), 6), (1, day(4), 24), (2, day(0), 0)])
