"""Per-table transformations for merging salespeople in the sales database."""

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators import mutations
from tallyfold.operators.integrity import Constraints, ForeignKey, Scope
from tallyfold.operators.joins import broadcast_if_small, fits_broadcast, semi_join
from tallyfold.operators.relational import union_by_name
from tallyfold.sources.schemas import ADDRESS_FIELDS, AMOUNT_COLUMNS
from tallyfold.sources.tables import Tables

PERSON = "business_entity_id"
IS_STORE = "entity_type = 'store'"
IS_EMPLOYEE = "entity_type = 'employee'"

TABLE_KEYS = {
    "order_headers": ("sales_order_id",),
    "addresses": ("address_id",),
    "entity_addresses": (PERSON, "address_id", "address_type_id"),
    "territory_history": (PERSON, "territory_id", "start_date"),
    "quota_history": (PERSON, "quota_date"),
    "salespeople": (PERSON,),
    "business_entities": (PERSON,),
}
SALES_TABLES = tuple(TABLE_KEYS)
SALES_CONSTRAINTS = Constraints(
    TABLE_KEYS,
    (
        ForeignKey("order_headers", "sales_person_id", "salespeople"),
        ForeignKey("business_entities", "sales_person_id", "salespeople", IS_STORE),
        ForeignKey("territory_history", PERSON, "salespeople"),
        ForeignKey("quota_history", PERSON, "salespeople"),
        ForeignKey("salespeople", PERSON, "business_entities"),
        ForeignKey("entity_addresses", "address_id", "addresses"),
    ),
)


@dataclass(frozen=True)
class Merge:
    """A plan for a set of merges, with one method per table that returns the table with change markers.

    In `legacy` mode, a source's quota and quota history are deleted instead of transferred to the target.
    This loses data and exists only to reproduce the results of earlier merges.
    """

    tables: Tables
    pairs: DataFrame
    # Requests whose original target still exists after the merge; only these can insert an address.
    address_requests: DataFrame
    merged_at: datetime
    legacy: bool = False
    # High-water mark for address IDs, including IDs whose rows have since been deleted.
    retired_address_id: int = 0
    _numbering: Lock = field(default_factory=Lock, init=False, repr=False)

    @classmethod
    def of_batch(
        cls,
        tables: Tables,
        requests: DataFrame,
        merged_at: datetime,
        legacy: bool = False,
    ) -> "Merge":
        """Build a plan from validated requests, whose sources are unique and never appear as a target."""
        pairs = requests.selectExpr(
            "request_id", "from_id", "to_id", "request_id AS precedence"
        )
        return cls(tables, broadcast_if_small(pairs), requests, merged_at, legacy)

    def marked(self, table_name: str) -> DataFrame:
        """Return the named table from `SALES_TABLES` with change markers."""
        return getattr(self, table_name)()

    def order_headers(self) -> DataFrame:
        """Reassign orders to the target without updating audit columns."""
        return mutations.remap_key(
            self.tables["order_headers"], self.pairs, "sales_person_id"
        )

    def territory_history(self) -> DataFrame:
        """Move territory assignments to the target. Overlapping periods are neither merged nor closed."""
        reassigned = mutations.remap_key(
            self.tables["territory_history"], self.pairs, PERSON
        )
        return self._stamped(reassigned, "territory_history")

    def quota_history(self) -> DataFrame:
        """Reassign quotas for dates the target is missing. Conflicting rows are deleted, never summed."""
        history = self.tables["quota_history"]
        if self.legacy:
            return mutations.delete_by_key(history, self.pairs, PERSON)
        return self._stamped(
            mutations.merge_history(history, self.pairs, PERSON, ["quota_date"]),
            "quota_history",
        )

    def salespeople(self) -> DataFrame:
        """Add the source's amounts to the target and delete the source."""
        excluded_columns = ["sales_quota"] if self.legacy else []
        return mutations.accumulate_balances(
            self.tables["salespeople"],
            self.pairs,
            PERSON,
            AMOUNT_COLUMNS,
            excluded_columns,
        )

    def business_entities(self) -> DataFrame:
        """Apply both `store_handover` and `retirement`, since stores and employees share one table."""
        return self.retirement(self.store_handover())

    def store_handover(self) -> DataFrame:
        """Reassign stores to the target."""
        entities = self.tables["business_entities"]
        reassigned = mutations.remap_key(
            entities, self.pairs, "sales_person_id", only=F.expr(IS_STORE)
        )
        return self._stamped(reassigned, "business_entities")

    def retirement(self, entities: DataFrame) -> DataFrame:
        """Soft-delete the source employee: mark it inactive and clear its emails, without updating audit columns."""
        updates = {"current_flag": F.lit(0), "email_addresses": F.array()}
        return mutations.soft_delete(
            entities, self.pairs, PERSON, updates, only=F.expr(IS_EMPLOYEE)
        )

    def addresses(self) -> DataFrame:
        """Delete the source's addresses and insert `new_addresses`."""
        inserts = self.new_addresses.select("request_id", "address_id", *ADDRESS_FIELDS)
        return self._stamped(
            mutations.append_rows(self.address_removal(), inserts), "addresses"
        )

    def entity_addresses(self) -> DataFrame:
        """Delete the source's address links and link `new_addresses` to their targets."""
        inserts = self.new_addresses.select(
            "request_id", *TABLE_KEYS["entity_addresses"]
        )
        return self._stamped(
            mutations.append_rows(self.link_removal(), inserts), "entity_addresses"
        )

    def link_removal(self) -> DataFrame:
        """Return `entity_addresses` with only the deletes marked."""
        return mutations.delete_by_key(
            self.tables["entity_addresses"], self.pairs, PERSON
        )

    def address_removal(self) -> DataFrame:
        """Return `addresses` with only the deletes marked. Addresses are never reassigned to the target."""
        return mutations.delete_cascade(
            self.tables["addresses"], self.link_removal(), "address_id"
        )

    def address_grants(self) -> DataFrame:
        """Return the first request per target and address type, where the target has no address of that type."""
        candidates = self.address_requests.selectExpr(
            "request_id", f"to_id AS {PERSON}", "address_type_id", *ADDRESS_FIELDS
        )
        existing_links = semi_join(
            self.tables["entity_addresses"], self.pairs.selectExpr(f"to_id AS {PERSON}")
        )
        return mutations.first_request_per_missing_key(
            candidates, existing_links.select(PERSON, "address_type_id")
        )

    def touched_keys(self) -> Scope:
        """Return the person and address IDs whose key constraints the merge can violate. Order IDs never change."""
        deleted_links = mutations.filter_changed_rows(self.link_removal(), "delete")
        affected_keys = {
            PERSON: self.pairs.selectExpr(
                f"explode(array(from_id, to_id)) AS {PERSON}"
            ),
            "address_id": deleted_links.select("address_id").union(
                self.new_addresses.select("address_id")
            ),
        }
        return {
            column: keys if fits_broadcast(keys) else None
            for column, keys in affected_keys.items()
        }

    @cached_property
    def last_address_id(self) -> int:
        """The highest address ID used before the merge. Links are included because they may be orphaned."""
        used_ids = union_by_name(
            self.tables[name].select("address_id")
            for name in ("addresses", "entity_addresses")
        )
        return max(
            used_ids.agg(F.max("address_id")).first()[0] or 0, self.retired_address_id
        )

    @property
    def new_addresses(self) -> DataFrame:
        """The `address_grants` with their new IDs, assigned only once even under concurrent access."""
        with self._numbering:
            return self._numbered_grants

    @cached_property
    def _numbered_grants(self) -> DataFrame:
        return mutations.assign_ids(
            self.address_grants(), "address_id", ["request_id"], self.last_address_id
        )

    def _stamped(self, marked_df: DataFrame, table_name: str) -> DataFrame:
        return mutations.update_audit_columns(
            marked_df, table_name, TABLE_KEYS[table_name], self.merged_at
        )
