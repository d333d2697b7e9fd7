"""Streaming jobs for merge requests and orders. A restarted job resumes from its checkpoint."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfold.operators.mutations import CHANGE, remap_key
from tallyfold.plans.merge.run import merge_backlog
from tallyfold.sources.schemas import MONEY_TOTAL
from tallyfold.sources.store import Draft, TableStore
from tallyfold.sources.upserts import add_to_totals
from tallyfold.streaming.batches import publish_each_batch


def apply_requests(
    requests: DataFrame,
    store: TableStore,
    clock: Callable[[], datetime] = datetime.now,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply incoming merge requests to the sales tables in `store`, as if they were executed sequentially.

    Each batch atomically commits the seven tables and the rows it appends to `refused_requests`.
    """
    return publish_each_batch(
        requests,
        store,
        lambda draft, batch_df: merge_backlog(draft, batch_df, clock()),
        interval,
    )


def maintain_order_totals(
    orders: DataFrame, pairs: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain `order_totals` per salesperson and year, remapping merge source IDs to their target IDs."""
    increments = remap_key(orders, pairs, "sales_person_id").selectExpr(
        "sales_person_id",
        "year(order_date) AS order_year",
        "1L AS order_count",
        f"bigint({CHANGE} IS NOT NULL) AS repointed_orders",
        f"CAST(total_due AS {MONEY_TOTAL}) AS order_total",
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        add_to_totals(
            draft,
            "order_totals",
            batch_df,
            ["sales_person_id", "order_year"],
            F.col("order_year"),
        )

    return publish_each_batch(increments, store, process_batch, interval)
