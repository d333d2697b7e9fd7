"""Streaming jobs for raw facts. Each function starts a query, or resumes it from its checkpoint on restart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfold.functions.dates import month_start, parse_date, week_start
from tallyfold.operators.joins import prefilter
from tallyfold.operators.relational import union_by_name
from tallyfold.operators.repeated_keys import split_by_key_uniqueness
from tallyfold.plans.regional.facts import (
    SUMMED_COUNT_COLUMNS,
    daily_facts,
    filter_valid_dates,
)
from tallyfold.plans.regional.locations import build_location_profile
from tallyfold.plans.regional.refresh import add_key_totals, read_stored_summaries
from tallyfold.plans.regional.reports import join_profile, split_reports_by_level
from tallyfold.sources.schemas import EXTRACT_COLUMNS
from tallyfold.sources.store import Draft, TableStore, period_label
from tallyfold.sources.tables import Tables
from tallyfold.sources.upserts import add_to_totals
from tallyfold.streaming.batches import publish_each_batch, build_stream_writer

SUBMISSION_TEXT = EXTRACT_COLUMNS["epidemiology"]

# Above this row count, it is not worth checking whether a batch's hashes fit in a broadcast.
SMALL_BATCH_ROWS = 1_000_000


def append_daily_facts(
    facts: DataFrame,
    location_index: DataFrame,
    table_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Build daily facts from incoming rows and append them exactly once to the Parquet table in `table_dir`."""
    return build_stream_writer(
        daily_facts(facts, location_index), f"{table_dir}/_stream", interval
    ).start(table_dir, "parquet")


def maintain_reports(
    facts: DataFrame, locations: Tables, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Refresh `report_country`, `report_state` and `report_county` from running totals per key."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        add_key_totals(draft, batch_df)
        summaries = read_stored_summaries(draft, locations["location_index"])
        draft.write_all(
            split_reports_by_level(
                join_profile(summaries, build_location_profile(locations))
            )
        )

    return publish_each_batch(
        facts.select("location_key", *SUMMED_COUNT_COLUMNS),
        store,
        process_batch,
        interval,
    )


def maintain_weekly_totals(
    facts: DataFrame,
    store: TableStore,
    grace_days: int = 14,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `weekly_totals` per location. A week closes `grace_days` after its Sunday.

    Rows loaded after that are counted as late and excluded from the totals. Lateness is derived from
    each row's `loaded_at`, so it does not depend on micro-batch boundaries.
    """
    increments = (
        filter_valid_dates(facts)
        .withColumn("week_start", week_start("date"))
        .withColumn("late", F.datediff("loaded_at", "week_start") > 6 + grace_days)
        .selectExpr(
            "location_key",
            "week_start",
            "bigint(NOT late) AS on_time_rows",
            "bigint(late) AS late_rows",
            "if(late, 0, new_confirmed) AS confirmed",
            "if(late, 0, new_deceased) AS deceased",
        )
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        add_to_totals(
            draft,
            "weekly_totals",
            batch_df,
            ["location_key", "week_start"],
            month_start("week_start"),
        )

    return publish_each_batch(increments, store, process_batch, interval)


def append_first_arrivals(
    facts: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate incoming rows and append new ones to `submissions` with their first load timestamp.

    Rows are duplicates if all their text columns are equal. Duplicates share a report date, so only
    the weekly partitions present in the batch are scanned. Only duplicate candidates are shuffled
    and compared by text; all other rows are appended without a shuffle.
    """
    week = week_start(parse_date("report_date"))
    text_hash = F.xxhash64(*SUBMISSION_TEXT).alias("text_hash")

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        submissions_df = batch_df.select(
            *SUBMISSION_TEXT, "loaded_at", F.lit(False).alias("is_stored")
        )
        if "submissions" in draft.names:
            daily_counts = batch_df.groupBy("report_date").count()
            weekly_counts = dict(
                daily_counts.groupBy(period_label(week)).sum("count").collect()
            )
            stored_df = draft.table("submissions", weekly_counts).select(
                *SUBMISSION_TEXT, text_hash
            )
            if sum(weekly_counts.values()) <= SMALL_BATCH_ROWS:
                stored_df = prefilter(stored_df, batch_df.select(text_hash))
            submissions_df = union_by_name(
                [
                    submissions_df,
                    stored_df.select(*SUBMISSION_TEXT, F.lit(True).alias("is_stored")),
                ]
            )
        unique_df, candidates_df = split_by_key_uniqueness(
            submissions_df, SUBMISSION_TEXT
        )
        deduplicated_df = candidates_df.groupBy(*SUBMISSION_TEXT).agg(
            F.min("loaded_at").alias("loaded_at"),
            F.bool_or("is_stored").alias("is_stored"),
        )
        draft.append(
            "submissions",
            union_by_name([unique_df, deduplicated_df])
            .filter("NOT is_stored")
            .drop("is_stored"),
            week,
        )

    return publish_each_batch(facts, store, process_batch, interval)
