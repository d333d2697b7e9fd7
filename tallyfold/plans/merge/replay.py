"""Replay backlogs of interdependent merge requests, including chains and cycles."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tallyfold.operators.graphs import find_terminal_nodes
from tallyfold.operators.joins import broadcast_if_small, flag_matches, lookup
from tallyfold.operators.ordered_merges import merge_in_order
from tallyfold.operators.relational import first_per_key
from tallyfold.plans.merge.effects import Merge
from tallyfold.plans.merge.validation import (
    ASSIGNMENT_KEY,
    address_sharers,
    screen_requests,
)
from tallyfold.session import materialize, materialize_as_table
from tallyfold.sources.tables import Tables


def resolve_chains(requests: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Follow each source's first valid request to its final target, regardless of request order."""
    valid_requests = screen_requests(requests, salespeople).filter("status IS NULL")
    candidate_edges = valid_requests.selectExpr(
        "from_id", "request_id", "to_id AS survivor_id"
    )
    edges = first_per_key(candidate_edges, ["from_id"], ["request_id"])
    return find_terminal_nodes(edges, "from_id", "survivor_id").selectExpr(
        "*", "hops IS NULL AS endless"
    )


@dataclass(frozen=True)
class ReplayResult:
    """The result of processing merge requests sequentially."""

    tables: Tables
    # The requests with their `status` and, for 'applied' ones, the `survivor_id` that finally owns the records.
    outcomes: DataFrame
    pairs: DataFrame

    def as_merge(self, merged_at: datetime) -> Merge:
        """Build a single merge equivalent to running the applied requests in order."""
        # An address added for a target that is later merged away would be deleted again.
        surviving_target_requests = self.outcomes.filter("survivor_id = to_id")
        return Merge(
            self.tables,
            broadcast_if_small(self.pairs),
            surviving_target_requests,
            merged_at,
        )


def replay_requests(requests: DataFrame, tables: Tables) -> ReplayResult:
    """Evaluate requests in order, each against the table state produced by earlier applied requests.

    A request is 'invalid' if its source or target is unknown or already merged away. Otherwise it may be
    rejected as 'self_merge', 'shared_address' or 'territory_clash' (including inherited assignments).
    """
    requests = materialize_as_table(requests)
    referenced_salespeople = _filter_by_keys(
        tables["salespeople"],
        requests.selectExpr("explode(array(from_id, to_id)) AS business_entity_id"),
    )
    source_links = _filter_by_keys(
        tables["entity_addresses"], requests.selectExpr("from_id AS business_entity_id")
    )
    links = _filter_by_keys(
        tables["entity_addresses"],
        materialize_as_table(source_links.select("address_id")),
    )
    # Address sharing is constant during a replay: entities that share an address cannot be merged away,
    # and added addresses are always new.
    shared_address_entities = address_sharers(links).selectExpr(
        "business_entity_id AS from_id"
    )
    screened = materialize(
        flag_matches(
            screen_requests(requests, referenced_salespeople),
            shared_address_entities,
            "_shared",
        )
    )
    pairs = merge_in_order(
        screened.filter("status IS NULL AND NOT _shared").select(
            "request_id", "from_id", "to_id"
        ),
        tables["territory_history"].selectExpr(
            "business_entity_id AS holder", *ASSIGNMENT_KEY
        ),
    )
    merged_sources = pairs.selectExpr(
        "from_id", "request_id AS _source_left", "to_id AS _survivor"
    )
    merged_targets = pairs.selectExpr("from_id AS to_id", "request_id AS _target_left")
    outcomes = lookup(
        lookup(screened, merged_sources, ["from_id"]), merged_targets, ["to_id"]
    ).selectExpr(
        "* EXCEPT (status, _shared, _source_left, _survivor, _target_left)",
        """CASE WHEN least(_source_left, _target_left) < request_id THEN 'invalid'
                WHEN status IS NOT NULL THEN status
                WHEN _shared THEN 'shared_address'
                WHEN _source_left = request_id THEN 'applied'
                ELSE 'territory_clash' END AS status""",
        "if(_source_left = request_id, _survivor, NULL) AS survivor_id",
    )
    return ReplayResult(tables, materialize(outcomes), pairs)


def _filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` with `keys`, avoiding a shuffle if `keys` is small enough to broadcast."""
    return lookup(rows, broadcast_if_small(keys), keys.columns, "left_semi")
