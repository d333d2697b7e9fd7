"""Test that replaying a backlog processes only the rows of the salespeople its requests reference."""

from datetime import date

from tallyfold.operators import ordered_merges
from tallyfold.plans.merge import replay
from tallyfold.plans.merge.inputs import load_request_tables
from tests.support import assert_same_rows, write_tables


def test_unreferenced_rows_are_not_grouped_or_joined(spark, tmp_path, monkeypatch):
    # Synthetic data: 3 shares an address with 50, who is in no request, and 5 has a territory conflict with 6.
    person_ids = range(1, 100)
    rows = {
        "salespeople": [(person_id,) for person_id in person_ids],
        "entity_addresses": [
            (person_id, 3 if person_id == 50 else person_id, 1)
            for person_id in person_ids
        ],
        "territory_history": [
            (person_id, 5 if person_id == 6 else person_id, date(2020, 1, 1))
            for person_id in person_ids
        ],
        "merge_requests": [
            {"request_id": n, "from_id": n, "to_id": n + 1, "address_type_id": 1}
            for n in (1, 3, 5)
        ],
    }
    tables = load_request_tables(spark, write_tables(tmp_path, rows))
    row_counts = {}

    def spy_on_row_count(module, name, arg_index):
        original = getattr(module, name)

        def spy(*args):
            row_counts[name] = args[arg_index].count()
            return original(*args)

        monkeypatch.setattr(module, name, spy)

    spy_on_row_count(replay, "screen_requests", 1)
    spy_on_row_count(replay, "address_sharers", 0)
    spy_on_row_count(ordered_merges, "_flag_hubs", 1)
    outcomes = replay.replay_requests(tables["merge_requests"], tables).outcomes.select(
        "request_id", "status"
    )
    assert_same_rows(
        outcomes, [(1, "applied"), (3, "shared_address"), (5, "territory_clash")]
    )
    assert row_counts == {"screen_requests": 6, "address_sharers": 4, "_flag_hubs": 4}
