"""Incremental refresh of stored facts and totals from new imports."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.dates import month_start
from tallyfold.operators.relational import clean_counts, delete_where
from tallyfold.plans.regional.facts import SUMMED_COUNT_COLUMNS, filter_valid_dates
from tallyfold.plans.regional.locations import classify_locations
from tallyfold.plans.regional.summaries import summarize
from tallyfold.session import new_scratch_path
from tallyfold.sources.schemas import COUNT_COLUMNS
from tallyfold.sources.store import Draft, Snapshot, TableStore
from tallyfold.sources.upserts import add_to_totals, upsert_latest

SUBMISSION_KEY = ("location_key", "date", "reporter")

_INITIAL_LOAD = "initial"


def iter_monthly_imports(
    facts: DataFrame, first_month: date
) -> Iterator[tuple[str, DataFrame]]:
    """Yield named batches of facts: everything loaded before `first_month`, then one batch per load month.

    The initial load is read directly from the source. Later imports are partitioned by month in a single
    pass, so reading a monthly batch scans only its own partition.
    """
    imports_draft = TableStore(
        facts.sparkSession, new_scratch_path(facts.sparkSession, "imports")
    ).draft()
    load_date = F.to_date("loaded_at")
    is_incremental = load_date >= first_month
    imports_draft.write_periods(
        "facts", facts.filter(is_incremental), month_start(load_date)
    )
    yield _INITIAL_LOAD, delete_where(facts, is_incremental)
    for period in sorted(imports_draft.periods("facts")):
        yield period, imports_draft.table("facts", [period])


def upsert_latest_facts(store: TableStore, facts: DataFrame) -> Snapshot:
    """Upsert raw facts into `latest_facts`, keeping the most recently loaded row per submission key.

    Ties on `loaded_at` are broken by the higher counts, so the upsert is idempotent and independent of
    batch order. Only the month partitions for the batch's report dates are rewritten.
    """
    draft = store.draft()
    updates = filter_valid_dates(facts).select(
        *SUBMISSION_KEY, *COUNT_COLUMNS, "loaded_at"
    )
    upsert_latest(
        draft,
        "latest_facts",
        updates,
        SUBMISSION_KEY,
        ("loaded_at", *COUNT_COLUMNS),
        month_start("date"),
    )
    return draft.publish()


def add_key_totals(draft: Draft, facts: DataFrame) -> None:
    """Add the counts of raw facts to the running totals in `key_totals`.

    Keys that are missing from the index or have no confirmed cases are retained, since either may change
    later. Totals use a wider type than the summaries, so an overflow on a key that no summary includes
    cannot fail the batch.
    """
    counts = clean_counts(
        facts.select("location_key", *SUMMED_COUNT_COLUMNS), SUMMED_COUNT_COLUMNS
    )
    decimal_counts = counts.withColumns(
        {name: F.col(name).cast("decimal(38,0)") for name in SUMMED_COUNT_COLUMNS}
    )
    add_to_totals(draft, "key_totals", decimal_counts, ["location_key"])


def refresh_totals(store: TableStore, batch_name: str, facts: DataFrame) -> bool:
    """Add one batch of raw facts to the stored totals. Return False if the batch was already applied."""
    draft = store.draft()
    applied_batches = draft.notes.setdefault("totalled_batches", [])
    if batch_name in applied_batches:
        return False
    add_key_totals(draft, facts)
    applied_batches.append(batch_name)
    draft.publish()
    return True


def read_stored_summaries(snapshot: Snapshot, index: DataFrame) -> DataFrame:
    """Build the union of all level summaries from the stored totals and the current location index."""
    bigint_columns = {
        name: F.col(name).try_cast("bigint") for name in SUMMED_COUNT_COLUMNS
    }
    return summarize(
        snapshot.table("key_totals").withColumns(bigint_columns),
        classify_locations(index),
    )
