"""DuckDB reference queries used to test the intermediate results of a batch merge."""

from tallyfold.plans.merge.effects import TABLE_KEYS
from tallyfold.plans.merge.queries_sql import with_merge_ctes, violations
from tallyfold.sources.schemas import AMOUNT_COLUMNS

EXISTING_VIOLATIONS = violations()

SOURCE_ADDRESS_IDS = with_merge_ctes("SELECT request_id, address_id FROM source_links")

DELETED_ADDRESSES = with_merge_ctes(
    "SELECT DISTINCT a.*, request_id FROM addresses a JOIN source_links USING (address_id)"
)

REMAINING_LINKS = with_merge_ctes("SELECT * FROM kept_links")

MISSING_ADDRESS_TYPES = with_merge_ctes(
    "SELECT request_id, to_id AS business_entity_id, address_type_id FROM grants"
)

NEW_ADDRESS_IDS = with_merge_ctes("SELECT request_id, address_id FROM grants")

MERGED_ADDRESSES = with_merge_ctes("SELECT * FROM new_addresses")

STAMPED_ASSIGNMENTS = with_merge_ctes(
    """
SELECT n.*, request_id
FROM territory_history t JOIN pairs ON t.business_entity_id = from_id
     JOIN new_territory_history n
     ON n.business_entity_id = to_id AND n.territory_id = t.territory_id AND n.start_date = t.start_date"""
)

MOVED_QUOTAS = with_merge_ctes("""
SELECT n.*, request_id
FROM source_quotas q JOIN new_quota_history n ON n.business_entity_id = to_id AND n.quota_date = q.quota_date
WHERE kept_owner_id = from_id""")

SOURCE_AMOUNTS = with_merge_ctes(
    f"""
SELECT from_id, to_id, {", ".join(AMOUNT_COLUMNS)} FROM pairs JOIN salespeople ON business_entity_id = from_id"""
)

TARGET_AMOUNTS = with_merge_ctes(
    """
SELECT * EXCLUDE (modified_date) FROM new_salespeople WHERE business_entity_id IN (SELECT to_id FROM pairs)"""
)

MERGED_ROW_KEYS = with_merge_ctes(
    " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, concat_ws('|', {', '.join(key)}) AS row_key, modified_date FROM new_{table}"
        for table, key in TABLE_KEYS.items()
    )
)
