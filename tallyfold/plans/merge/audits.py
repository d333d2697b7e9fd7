"""Read-only audits of a merge, for use before or after it runs."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.identifiers import format_key
from tallyfold.operators.intervals import count_overlaps, sum_into_periods
from tallyfold.operators.joins import lookup
from tallyfold.operators.mutations import (
    CAUSE,
    CHANGE,
    TARGET,
    filter_changed_rows,
    apply_changes,
    select_source_rows,
    deduplicate_history,
)
from tallyfold.operators.relational import union_by_name, union_with_label
from tallyfold.plans.merge.effects import PERSON, SALES_TABLES, TABLE_KEYS, Merge
from tallyfold.session import materialize
from tallyfold.sources.schemas import ADDRESS_FIELDS, AMOUNT_COLUMNS, MONEY_TOTAL
from tallyfold.sources.tables import Tables

QUOTA_PERIOD_DAYS = 92
# The distinct column names across all seven sales tables.
SALES_COLUMNS = (
    *(
        PERSON,
        "sales_person_id",
        "sales_order_id",
        "order_date",
        "total_due",
        "order_note",
    ),
    *("address_id", "address_type_id", *ADDRESS_FIELDS),
    *("territory_id", "start_date", "end_date", "quota_date", *AMOUNT_COLUMNS),
    *(
        "entity_type",
        "entity_name",
        "birth_date",
        "current_flag",
        "email_addresses",
        "rowguid",
        "modified_date",
    ),
)


def _with_tracking_columns(merge: Merge, **columns_by_table: dict) -> Merge:
    """Return a copy of the merge whose tables have extra columns that preserve pre-merge values."""
    extended_tables = {
        name: merge.tables[name].withColumns(columns)
        for name, columns in columns_by_table.items()
    }
    return replace(merge, tables={**merge.tables, **extended_tables})


def build_change_log(merge: Merge) -> DataFrame:
    """Return the pre-merge key, action and request ID of every existing row that the merge updates or deletes."""
    keyed_merge = _with_tracking_columns(
        merge, **{name: {"_key": format_key(key)} for name, key in TABLE_KEYS.items()}
    )
    without_inserts = {
        "addresses": keyed_merge.address_removal(),
        "entity_addresses": keyed_merge.link_removal(),
    }
    marked_tables = {
        name: (
            without_inserts[name]
            if name in without_inserts
            else keyed_merge.marked(name)
        )
        for name in SALES_TABLES
    }
    columns = ("_key AS row_key", f"{CHANGE} AS action", f"{CAUSE} AS request_id")
    changes = {
        name: filter_changed_rows(df, "update", "delete").selectExpr(*columns)
        for name, df in marked_tables.items()
    }
    return union_with_label(changes, "table_name")


def union_keyed_rows(tables: Tables, last_old_address_id: int) -> DataFrame:
    """Union the seven sales tables with a string key per row, for comparing the results of two runs.

    IDs of inserted addresses may differ between runs, so those addresses and their links are keyed by owner and type.
    """
    is_inserted = F.col("address_id") > last_old_address_id
    natural_key = F.concat(F.lit("new|"), format_key((PERSON, "address_type_id")))
    links = tables["entity_addresses"].withColumn(
        "_added", F.when(is_inserted, natural_key)
    )
    addresses = tables["addresses"].join(
        links.filter(is_inserted).select("address_id", "_added"), "address_id", "left"
    )
    tagged_tables = {**tables, "addresses": addresses, "entity_addresses": links}
    keyed_tables = {
        name: tagged_tables[name].withColumn("_key", format_key(key))
        for name, key in TABLE_KEYS.items()
    }
    row_key = F.coalesce("_added", "_key").alias("row_key")
    return union_with_label(keyed_tables, "table_name").select(
        "table_name", row_key, *SALES_COLUMNS
    )


def dry_run(merge: Merge) -> DataFrame:
    """Count the rows each request would reassign and delete, and flag whether it would insert an address."""
    entities = merge.tables["business_entities"].withColumn(
        "_emails", F.array_size("email_addresses")
    )
    metric_specs = [
        (merge.order_headers(), {"orders_moved": "1"}),
        (merge.store_handover(), {"stores_moved": "1"}),
        (merge.territory_history(), {"territories_moved": "1"}),
        (
            merge.quota_history(),
            {
                "quotas_moved": f"int({CHANGE} = 'update')",
                "quotas_dropped": f"int({CHANGE} = 'delete')",
            },
        ),
        (merge.address_removal(), {"addresses_deleted": "1"}),
        (merge.retirement(entities), {"emails_deleted": "_emails"}),
    ]
    metric_dfs = [
        filter_changed_rows(marked_df, "update", "delete").selectExpr(
            f"{CAUSE} AS request_id",
            *[f"{expr} AS {name}" for name, expr in metrics.items()],
        )
        for marked_df, metrics in metric_specs
    ]
    requests = merge.address_requests.select("request_id", "from_id", "to_id")
    return (
        union_by_name(
            [
                requests,
                *metric_dfs,
                merge.address_grants().selectExpr("request_id", "true AS granted"),
            ]
        )
        .groupBy("request_id")
        .agg(
            *[F.max(name).alias(name) for name in ("from_id", "to_id")],
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for _, metrics in metric_specs
                for name in metrics
            ],
            F.expr("count(granted) > 0").alias("adds_address"),
        )
    )


def find_quota_collisions(merge: Merge) -> DataFrame:
    """Return the quota rows that the merge drops due to a date conflict, each joined to the retained row."""
    quotas = merge.tables["quota_history"].select(PERSON, "quota_date", "sales_quota")
    retained_quotas = deduplicate_history(
        quotas, merge.pairs, PERSON, ["quota_date"]
    ).withColumnsRenamed({PERSON: "kept_owner_id", "sales_quota": "kept_quota"})
    return (
        lookup(
            select_source_rows(quotas, merge.pairs, PERSON),
            retained_quotas,
            [TARGET, "quota_date"],
        )
        .filter(f"{PERSON} <> kept_owner_id")
        .selectExpr(
            f"{PERSON} AS from_id",
            "quota_date",
            f"{TARGET} AS to_id",
            "sales_quota AS dropped_quota",
            "kept_owner_id",
            "kept_quota",
        )
    )


def compare_legacy_quotas(merge: Merge) -> DataFrame:
    """Compare each target's post-merge quota and quota history between legacy mode and the corrected merge."""
    mode_results = []
    for legacy in (True, False):
        variant = replace(merge, legacy=legacy)
        targets = filter_changed_rows(variant.salespeople(), "update").selectExpr(
            PERSON, "sales_quota AS balance"
        )
        history = apply_changes(variant.quota_history()).selectExpr(
            PERSON, "sales_quota AS quota"
        )
        mode_results.append(
            union_by_name([targets, history]).withColumn("legacy", F.lit(legacy))
        )
    return (
        union_by_name(mode_results)
        .groupBy(PERSON)
        .agg(
            F.expr("max(balance) FILTER (WHERE legacy) AS legacy_sales_quota"),
            F.expr("max(balance) FILTER (WHERE NOT legacy) AS sales_quota"),
            F.expr("count(quota) FILTER (WHERE legacy) AS legacy_quota_rows"),
            F.expr("count(quota) FILTER (WHERE NOT legacy) AS quota_rows"),
            F.expr(
                f"CAST(coalesce(sum(if(legacy, -quota, quota)), 0) AS {MONEY_TOTAL}) AS lost_history_amount"
            ),
        )
        .filter("sales_quota IS NOT NULL")
    )


def quota_attainment(quotas: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute order totals and attainment per quota period, which ends after 92 days or at the person's next quota."""
    sales = orders.selectExpr(
        f"sales_person_id AS {PERSON}",
        "order_date",
        "1 AS order_count",
        "total_due AS order_total",
    )
    periods = quotas.select(PERSON, "quota_date", "sales_quota")
    measures = ["order_count", "order_total"]
    totals = sum_into_periods(
        periods, sales, PERSON, "quota_date", "order_date", measures, QUOTA_PERIOD_DAYS
    )
    return totals.withColumns(
        {
            "order_total": F.col("order_total").cast(MONEY_TOTAL),
            "attainment": F.expr(
                "try_divide(double(order_total), double(sales_quota))"
            ),
        }
    )


def find_territory_overlaps(merge: Merge) -> DataFrame:
    """Return assignments that overlap for the same person after the merge, with total and new overlap counts."""
    history = apply_changes(
        _with_tracking_columns(
            merge, territory_history={"_former": F.col(PERSON)}
        ).territory_history()
    )
    periods = history.filter("end_date IS NULL OR end_date >= start_date").select(
        *TABLE_KEYS["territory_history"], "end_date", "_former"
    )
    partition_keys = {"overlap_count": PERSON, "_old_overlaps": "_former"}
    return (
        count_overlaps(materialize(periods), "start_date", "end_date", partition_keys)
        .filter("overlap_count > 0")
        .selectExpr(
            "* EXCEPT (_former, _old_overlaps)",
            "overlap_count - _old_overlaps AS new_overlap_count",
        )
    )
