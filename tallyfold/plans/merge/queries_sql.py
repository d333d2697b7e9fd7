"""Reference implementations of the merge queries in plain DuckDB SQL over views of the input tables.

Tests compare the Spark jobs against these statements, which use none of the jobs' optimizations.
"""

from tallyfold.plans.merge.effects import TABLE_KEYS
from tallyfold.sources.schemas import ADDRESS_FIELDS, AMOUNT_COLUMNS

MERGE_TIME = "TIMESTAMP '2024-01-01 00:00:00'"


def rowguid_sql(table: str, *parts: str | None) -> str:
    """Build SQL for a name-based UUID from the table, new key, request ID and old rowguid (None for new rows)."""
    values = [f"'{table}'", *parts, "'2024-01-01T00:00:00.000'"]
    fields = ", ".join(
        f"'\"p{i}\":' || {_json_value_sql(value)}"
        for i, value in enumerate(values)
        if value
    )
    digest = f"md5('{{' || concat_ws(',', {fields}) || '}}')"
    return rf"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '\1-\2-3\3-8\4-\5')"


def _json_value_sql(value: str) -> str:
    return f"if(typeof({value}) = 'BIGINT', CAST({value} AS VARCHAR), '\"' || {value} || '\"')"


SOUND_REQUESTS = """
SELECT * FROM merge_requests
WHERE from_id IN (SELECT business_entity_id FROM salespeople)
  AND to_id IN (SELECT business_entity_id FROM salespeople) AND address_type_id IS NOT NULL"""

_SIEVES = f"""
sound AS ({SOUND_REQUESTS}),
distinct_people AS (SELECT * FROM sound WHERE from_id <> to_id),
firsts AS (SELECT * FROM distinct_people QUALIFY request_id = min(request_id) OVER (PARTITION BY from_id)),
unchained AS (SELECT * FROM firsts WHERE from_id NOT IN (SELECT to_id FROM firsts)),
unshared AS (
    SELECT * FROM unchained WHERE from_id NOT IN (
        SELECT a.business_entity_id FROM entity_addresses a JOIN entity_addresses b USING (address_id)
        WHERE a.business_entity_id <> b.business_entity_id)),
brought AS (SELECT * FROM unshared JOIN territory_history ON business_entity_id = from_id),
accepted AS (
    SELECT * FROM unshared WHERE request_id NOT IN (
        SELECT b.request_id FROM brought b JOIN territory_history t USING (territory_id, start_date)
        WHERE t.business_entity_id = b.to_id
        UNION ALL
        SELECT b.request_id FROM brought b JOIN brought e USING (to_id, territory_id, start_date)
        WHERE e.request_id < b.request_id))"""

MERGE_REQUEST_VALIDATION = f"""
WITH {_SIEVES}
SELECT request_id, from_id, to_id,
       CASE WHEN request_id IN (SELECT request_id FROM accepted) THEN 'accepted'
            WHEN request_id IN (SELECT request_id FROM unshared) THEN 'territory_clash'
            WHEN request_id IN (SELECT request_id FROM unchained) THEN 'shared_address'
            WHEN request_id IN (SELECT request_id FROM firsts) THEN 'chained'
            WHEN request_id IN (SELECT request_id FROM distinct_people) THEN 'repeated_source'
            WHEN request_id IN (SELECT request_id FROM sound) THEN 'self_merge'
            ELSE 'invalid' END AS status
FROM merge_requests"""

_BALANCES = ", ".join(
    f"CAST(if(g.to_id IS NULL, s.{name}, coalesce(s.{name}, 0) + coalesce(g.{name}, 0)) AS DECIMAL(19, 4)) AS {name}"
    for name in AMOUNT_COLUMNS
)

_EFFECTS = f"""
source_quotas AS (
    SELECT p.request_id, p.from_id, p.to_id, q.quota_date, q.sales_quota, q.rowguid,
           coalesce(own.business_entity_id, first(p.from_id) OVER rivals) AS kept_owner_id,
           coalesce(own.sales_quota, first(q.sales_quota) OVER rivals) AS kept_quota
    FROM pairs p JOIN quota_history q ON q.business_entity_id = p.from_id
         LEFT JOIN quota_history own ON own.business_entity_id = p.to_id AND own.quota_date = q.quota_date
    WINDOW rivals AS (PARTITION BY p.to_id, q.quota_date ORDER BY p.request_id)),
source_links AS (SELECT l.*, request_id FROM entity_addresses l JOIN pairs ON business_entity_id = from_id),
grants AS (
    SELECT *, row_number() OVER (ORDER BY request_id)
              + greatest(0, (SELECT max(address_id) FROM addresses), (SELECT max(address_id) FROM entity_addresses))
              AS address_id
    FROM (SELECT * FROM pairs p
          WHERE NOT EXISTS (SELECT 1 FROM entity_addresses l
                            WHERE l.business_entity_id = p.to_id AND l.address_type_id = p.address_type_id)
          QUALIFY request_id = min(request_id) OVER (PARTITION BY to_id, address_type_id))),
kept_addresses AS (SELECT * FROM addresses WHERE address_id NOT IN (SELECT address_id FROM source_links)),
kept_links AS (SELECT * FROM entity_addresses WHERE business_entity_id NOT IN (SELECT from_id FROM pairs)),
new_addresses AS (
    SELECT * FROM kept_addresses UNION ALL
    SELECT address_id, {", ".join(ADDRESS_FIELDS)}, {rowguid_sql("addresses", "address_id", "request_id", None)},
           {MERGE_TIME}
    FROM grants),
new_entity_addresses AS (
    SELECT * FROM kept_links UNION ALL
    SELECT to_id, address_id, address_type_id,
           {rowguid_sql("entity_addresses", "to_id", "address_id", "address_type_id", "request_id", None)},
           {MERGE_TIME}
    FROM grants),
new_order_headers AS (
    SELECT o.* REPLACE (coalesce(to_id, sales_person_id) AS sales_person_id)
    FROM order_headers o LEFT JOIN pairs ON sales_person_id = from_id),
new_territory_history AS (
    SELECT * FROM territory_history WHERE business_entity_id NOT IN (SELECT from_id FROM pairs) UNION ALL
    SELECT to_id, territory_id, start_date, end_date,
           {rowguid_sql("territory_history", "to_id", "territory_id", "start_date", "request_id", "rowguid")},
           {MERGE_TIME}
    FROM territory_history JOIN pairs ON business_entity_id = from_id),
new_quota_history AS (
    SELECT * FROM quota_history WHERE business_entity_id NOT IN (SELECT from_id FROM pairs) UNION ALL
    SELECT to_id, quota_date, sales_quota,
           {rowguid_sql("quota_history", "to_id", "quota_date", "request_id", "rowguid")}, {MERGE_TIME}
    FROM source_quotas WHERE kept_owner_id = from_id),
new_salespeople AS (
    SELECT business_entity_id, {_BALANCES}, modified_date
    FROM salespeople s LEFT JOIN (
        SELECT to_id, {", ".join(f"sum({name}) AS {name}" for name in AMOUNT_COLUMNS)}
        FROM salespeople JOIN pairs ON business_entity_id = from_id GROUP BY to_id) g ON business_entity_id = to_id
    WHERE business_entity_id NOT IN (SELECT from_id FROM pairs)),
new_business_entities AS (
    SELECT e.* REPLACE (
        if(retired.from_id IS NULL, current_flag, 0) AS current_flag,
        if(retired.from_id IS NULL, email_addresses, []) AS email_addresses,
        coalesce(moved.to_id, sales_person_id) AS sales_person_id,
        if(moved.to_id IS NULL, rowguid,
           {rowguid_sql("business_entities", "business_entity_id", "moved.request_id", "rowguid")}) AS rowguid,
        if(moved.to_id IS NULL, modified_date, {MERGE_TIME}) AS modified_date)
    FROM business_entities e
         LEFT JOIN pairs moved ON if(entity_type = 'store', sales_person_id, NULL) = moved.from_id
         LEFT JOIN pairs retired ON if(entity_type = 'employee', business_entity_id, NULL) = retired.from_id),
changes(table_name, row_key, action, request_id) AS (
    SELECT 'order_headers', concat(sales_order_id), 'update', request_id
    FROM order_headers JOIN pairs ON sales_person_id = from_id
    UNION ALL SELECT 'addresses', concat(address_id), 'delete', min(request_id)
    FROM addresses JOIN source_links USING (address_id) GROUP BY address_id
    UNION ALL SELECT 'entity_addresses', concat_ws('|', business_entity_id, address_id, address_type_id), 'delete',
                     request_id
    FROM source_links
    UNION ALL SELECT 'territory_history', concat_ws('|', from_id, territory_id, start_date), 'update', request_id
    FROM territory_history JOIN pairs ON business_entity_id = from_id
    UNION ALL SELECT 'quota_history', concat_ws('|', from_id, quota_date),
                     if(kept_owner_id = from_id, 'update', 'delete'), request_id
    FROM source_quotas
    UNION ALL SELECT 'salespeople', concat(from_id), 'delete', request_id FROM pairs
    UNION ALL SELECT 'salespeople', concat(to_id), 'update', min(request_id) FROM pairs GROUP BY to_id
    UNION ALL SELECT 'business_entities', concat(business_entity_id), 'update', request_id
    FROM business_entities JOIN pairs
         ON from_id = CASE entity_type WHEN 'store' THEN sales_person_id WHEN 'employee' THEN business_entity_id END)"""


def with_merge_ctes(query: str, pairs: str = "SELECT * FROM accepted") -> str:
    """Prefix `query` with CTEs for `pairs`, `changes` and each table's post-merge state, `new_<table>`."""
    return f"WITH {_SIEVES}, pairs AS MATERIALIZED ({pairs}), {_EFFECTS} {query}"


MERGE_ORDERS = with_merge_ctes("SELECT * FROM new_order_headers")
MERGE_TERRITORY_HISTORY = with_merge_ctes("SELECT * FROM new_territory_history")
MERGE_QUOTA_HISTORY = with_merge_ctes("SELECT * FROM new_quota_history")
MERGE_BALANCES = with_merge_ctes("SELECT * FROM new_salespeople")
MERGE_CHANGE_LOG = with_merge_ctes("SELECT * FROM changes")

MERGE_STORES = with_merge_ctes("""
SELECT business_entity_id, entity_name, sales_person_id, rowguid, modified_date
FROM new_business_entities WHERE entity_type = 'store'""")

MERGE_RETIRE_EMPLOYEES = with_merge_ctes("""
SELECT business_entity_id, current_flag, email_addresses, rowguid, modified_date
FROM new_business_entities WHERE entity_type = 'employee'""")

MERGE_ADDRESS_REMOVAL = with_merge_ctes(
    """
SELECT 'entity_addresses' AS table_name, address_id, business_entity_id, address_type_id, rowguid, modified_date
FROM kept_links
UNION ALL SELECT 'addresses', address_id, NULL, NULL, rowguid, modified_date FROM kept_addresses"""
)

MERGE_ADDRESS_INSERT = with_merge_ctes("""
SELECT l.business_entity_id, l.address_type_id, request_id, a.* EXCLUDE (rowguid, modified_date),
       a.rowguid AS address_rowguid, l.rowguid AS link_rowguid, a.modified_date
FROM grants g JOIN new_addresses a ON a.address_id = g.address_id
     JOIN new_entity_addresses l ON l.address_id = g.address_id""")

_ROW_COUNTS = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
       count(*) FILTER (action = 'delete') AS rows_deleted,
       (SELECT count(*) FROM grants WHERE '{table}' IN ('addresses', 'entity_addresses')) AS rows_inserted,
       count(*) FILTER (action = 'update') AS rows_updated, (SELECT count(*) FROM new_{table}) AS rows_after
FROM changes WHERE changes.table_name = '{table}'""" for table in TABLE_KEYS)

SALESPERSON_MERGE_BATCH = with_merge_ctes(_ROW_COUNTS)

SALESPERSON_MERGE_SINGLE = with_merge_ctes(
    f"SELECT table_name, from_id, to_id, c.* EXCLUDE (table_name) FROM ({_ROW_COUNTS}) c, pairs",
    pairs="SELECT * FROM accepted ORDER BY request_id LIMIT 1",
)

_PARENTS = {
    "order_headers": ("sales_person_id", "salespeople"),
    "business_entities": (
        "if(entity_type = 'store', sales_person_id, NULL)",
        "salespeople",
    ),
    "territory_history": ("business_entity_id", "salespeople"),
    "quota_history": ("business_entity_id", "salespeople"),
    "salespeople": ("business_entity_id", "business_entities"),
    "entity_addresses": ("address_id", "addresses"),
}


def violations(prefix: str = "") -> str:
    """Build SQL that counts constraint violations per table and rule, for the tables named `<prefix><table>`."""
    duplicate_queries = [
        f"""SELECT '{table}' AS table_name, 'duplicate_key' AS rule, count(*) AS violations
            FROM (SELECT 1 FROM {prefix}{table} GROUP BY {", ".join(key)} HAVING count(*) > 1)"""
        for table, key in TABLE_KEYS.items()
    ]
    orphan_queries = [
        f"""SELECT '{table}', 'orphan', count({foreign_key}) FROM {prefix}{table}
            WHERE {foreign_key} NOT IN (SELECT {TABLE_KEYS[parent][0]} FROM {prefix}{parent})"""
        for table, (foreign_key, parent) in _PARENTS.items()
    ]
    return " UNION ALL ".join(duplicate_queries + orphan_queries)


MERGE_INTEGRITY_ROLLBACK = with_merge_ctes(
    f"""
SELECT table_name, rule, violations_before, violations_after, published,
       if(published, rows_after, rows_before) AS visible_rows
FROM (SELECT table_name, rule, b.violations AS violations_before, a.violations AS violations_after,
             bool_and(a.violations <= b.violations) OVER () AS published
      FROM ({violations()}) b JOIN ({violations("new_")}) a USING (table_name, rule))
     JOIN ({_ROW_COUNTS}) USING (table_name)""",
    pairs="SELECT * FROM unchained",
)

MERGE_DRY_RUN = with_merge_ctes("""
SELECT request_id, from_id, to_id,
       (SELECT count(*) FROM order_headers WHERE sales_person_id = p.from_id) AS orders_moved,
       (SELECT count(*) FROM business_entities WHERE entity_type = 'store' AND sales_person_id = p.from_id)
           AS stores_moved,
       (SELECT count(*) FROM territory_history WHERE business_entity_id = p.from_id) AS territories_moved,
       (SELECT count(*) FROM source_quotas q WHERE q.from_id = p.from_id AND kept_owner_id = q.from_id)
           AS quotas_moved,
       (SELECT count(*) FROM source_quotas q WHERE q.from_id = p.from_id AND kept_owner_id <> q.from_id)
           AS quotas_dropped,
       (SELECT count(DISTINCT address_id) FROM addresses JOIN entity_addresses USING (address_id)
        WHERE business_entity_id = p.from_id) AS addresses_deleted,
       coalesce((SELECT len(email_addresses) FROM business_entities
                 WHERE entity_type = 'employee' AND business_entity_id = p.from_id), 0) AS emails_deleted,
       request_id IN (SELECT request_id FROM grants) AS adds_address
FROM pairs p""")

MERGE_LEGACY_LOSSES = with_merge_ctes("""
SELECT business_entity_id, coalesce(s.sales_quota, 0) AS legacy_sales_quota, n.sales_quota,
       (SELECT count(*) FROM quota_history q WHERE q.business_entity_id = s.business_entity_id) AS legacy_quota_rows,
       (SELECT count(*) FROM new_quota_history q WHERE q.business_entity_id = s.business_entity_id) AS quota_rows,
       (SELECT CAST(coalesce(sum(q.sales_quota), 0) AS DECIMAL(29, 4)) FROM source_quotas q
        WHERE to_id = s.business_entity_id AND kept_owner_id = from_id) AS lost_history_amount
FROM salespeople s JOIN new_salespeople n USING (business_entity_id)
WHERE business_entity_id IN (SELECT to_id FROM pairs)""")

QUOTA_COLLISIONS = with_merge_ctes("""
SELECT from_id, quota_date, to_id, sales_quota AS dropped_quota, kept_owner_id, kept_quota
FROM source_quotas WHERE kept_owner_id <> from_id""")

QUOTA_ATTAINMENT_AFTER_MERGE = with_merge_ctes("""
SELECT business_entity_id, quota_date, sales_quota, count(sales_order_id) AS order_count,
       CAST(coalesce(sum(total_due), 0) AS DECIMAL(29, 4)) AS order_total,
       CAST(coalesce(sum(total_due), 0) AS DOUBLE) / nullif(CAST(sales_quota AS DOUBLE), 0) AS attainment
FROM (SELECT *, least(quota_date + 92, lead(quota_date) OVER (PARTITION BY business_entity_id ORDER BY quota_date))
                AS closed_on
      FROM new_quota_history)
     LEFT JOIN new_order_headers
     ON sales_person_id = business_entity_id AND order_date >= quota_date AND order_date < closed_on
GROUP BY 1, 2, 3""")

TERRITORY_OVERLAPS_AFTER_MERGE = with_merge_ctes("""
, periods AS (
    SELECT coalesce(to_id, business_entity_id) AS owner, business_entity_id AS former_owner, territory_id,
           start_date, end_date
    FROM territory_history LEFT JOIN pairs ON business_entity_id = from_id
    WHERE end_date IS NULL OR end_date >= start_date)
SELECT owner AS business_entity_id, a.territory_id, a.start_date, a.end_date, count(*) AS overlap_count,
       count(*) FILTER (a.former_owner <> b.former_owner) AS new_overlap_count
FROM periods a JOIN periods b USING (owner)
WHERE (a.territory_id, a.start_date) <> (b.territory_id, b.start_date)
  AND coalesce(b.start_date <= a.end_date, true) AND coalesce(a.start_date <= b.end_date, true)
GROUP BY 1, 2, 3, 4""")

MERGE_CHAIN_RESOLUTION = f"""
WITH RECURSIVE links AS (
    SELECT from_id, min(request_id) AS request_id, arg_min(to_id, request_id) AS to_id
    FROM ({SOUND_REQUESTS}) WHERE from_id <> to_id GROUP BY from_id),
walks(from_id, survivor_id, hops) AS (
    SELECT from_id, to_id, CAST(1 AS BIGINT) FROM links WHERE to_id NOT IN (SELECT from_id FROM links)
    UNION ALL
    SELECT l.from_id, survivor_id, hops + 1 FROM walks w JOIN links l ON l.to_id = w.from_id)
SELECT from_id, request_id, survivor_id, hops, hops IS NULL AS endless FROM links LEFT JOIN walks USING (from_id)"""

DUPLICATE_SALESPERSON_GROUPS = """
WITH RECURSIVE held AS (
    SELECT DISTINCT business_entity_id, lower(trim(email, ' ')) AS email
    FROM (SELECT business_entity_id, unnest(email_addresses) AS email
          FROM business_entities JOIN salespeople USING (business_entity_id))),
personal AS (SELECT * FROM held WHERE email <> '' QUALIFY count(*) OVER (PARTITION BY email) <= 10),
links AS (
    SELECT a.business_entity_id AS one, b.business_entity_id AS other
    FROM personal a JOIN personal b USING (email) WHERE one <> other),
reach(one, other) AS (SELECT * FROM links UNION SELECT r.one, l.other FROM reach r JOIN links l ON l.one = r.other)
SELECT one AS business_entity_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY one"""
