"""Reference merge implementation for tests. Applies requests sequentially to in-memory tables."""

import pyarrow.parquet as pq

from tallyfold.plans.merge.effects import PERSON, SALES_TABLES
from tallyfold.plans.merge.inputs import MERGE_TIMESTAMP
from tallyfold.sources.schemas import ADDRESS_FIELDS, AMOUNT_COLUMNS
from tallyfold.sources.tables import get_table_path
from tests.support import assert_same_rows

UPDATED_AUDIT_FIELDS = {"rowguid": "fresh", "modified_date": MERGE_TIMESTAMP}


class SequentialMergeReference:
    def __init__(self, data_dir):
        self.tables = {
            name: pq.read_table(get_table_path(data_dir, name)).to_pylist()
            for name in SALES_TABLES
        }
        self.requests = (
            pq.read_table(get_table_path(data_dir, "merge_requests"))
            .sort_by("request_id")
            .to_pylist()
        )
        address_rows = self.tables["addresses"] + self.tables["entity_addresses"]
        self.last_address_id = max(
            (row["address_id"] for row in address_rows), default=0
        )
        self.merged_into = {}

    def replay(self):
        """Process every request in order and return (request_id, from_id, to_id, status, survivor) for each."""
        outcomes = [(request, self.call(request)) for request in self.requests]
        return [
            (
                r["request_id"],
                r["from_id"],
                r["to_id"],
                status,
                self.survivor(r["from_id"]) if status == "applied" else None,
            )
            for r, status in outcomes
        ]

    def survivor(self, person_id):
        while person_id in self.merged_into:
            person_id = self.merged_into[person_id]
        return person_id

    def call(self, request):
        source = request["from_id"]
        target = request["to_id"]
        if not self.rows("salespeople", source) or not self.rows("salespeople", target):
            return "invalid"
        if request["address_type_id"] is None:
            return "invalid"
        if source == target:
            return "self_merge"
        source_address_ids = {
            link["address_id"] for link in self.rows("entity_addresses", source)
        }
        if any(
            link["address_id"] in source_address_ids and link[PERSON] != source
            for link in self.tables["entity_addresses"]
        ):
            return "shared_address"
        if self.assignments(source) & self.assignments(target):
            return "territory_clash"
        self.merged_into[source] = target
        self.tables["addresses"] = [
            row
            for row in self.tables["addresses"]
            if row["address_id"] not in source_address_ids
        ]
        self.add_address(request)
        self.hand_over(source, target)
        for name in ("entity_addresses", "quota_history", "salespeople"):
            self.tables[name] = [
                row for row in self.tables[name] if row[PERSON] != source
            ]
        return "applied"

    def rows(self, table, person_id, column=PERSON):
        return [row for row in self.tables[table] if row[column] == person_id]

    def assignments(self, person_id):
        return {
            (row["territory_id"], row["start_date"])
            for row in self.rows("territory_history", person_id)
        }

    def add_address(self, request):
        target = request["to_id"]
        address_type_id = request["address_type_id"]
        if all(
            link["address_type_id"] != address_type_id
            for link in self.rows("entity_addresses", target)
        ):
            self.last_address_id += 1
            address_key = {"address_id": self.last_address_id}
            self.tables["addresses"].append(
                {
                    **address_key,
                    **{name: request[name] for name in ADDRESS_FIELDS},
                    **UPDATED_AUDIT_FIELDS,
                }
            )
            self.tables["entity_addresses"].append(
                {
                    PERSON: target,
                    **address_key,
                    "address_type_id": address_type_id,
                    **UPDATED_AUDIT_FIELDS,
                }
            )

    def hand_over(self, source, target):
        for order in self.rows("order_headers", source, "sales_person_id"):
            order["sales_person_id"] = target
        for entity in self.rows("business_entities", source, "sales_person_id"):
            if entity["entity_type"] == "store":
                entity.update(UPDATED_AUDIT_FIELDS, sales_person_id=target)
        for entity in self.rows("business_entities", source):
            if entity["entity_type"] == "employee":
                entity.update(current_flag=0, email_addresses=[])
        target_quota_dates = {
            quota["quota_date"] for quota in self.rows("quota_history", target)
        }
        non_conflicting_quotas = [
            quota
            for quota in self.rows("quota_history", source)
            if quota["quota_date"] not in target_quota_dates
        ]
        for row in non_conflicting_quotas + self.rows("territory_history", source):
            row.update(UPDATED_AUDIT_FIELDS, business_entity_id=target)
        (source_row,), (target_row,) = self.rows("salespeople", source), self.rows(
            "salespeople", target
        )
        for column in AMOUNT_COLUMNS:
            target_row[column] = (target_row[column] or 0) + (source_row[column] or 0)

    def assert_published_as(self, snapshot):
        """Assert that the snapshot matches the reference tables, ignoring the values of generated ids and rowguids."""
        published = {
            name: [row.asDict() for row in snapshot.table(name).collect()]
            for name in SALES_TABLES
        }
        guids = [
            row["rowguid"]
            for rows in published.values()
            for row in rows
            if "rowguid" in row
        ]
        assert len(set(guids)) == len(guids)
        actual = _without_generated_values(published)
        expected = _without_generated_values(self.tables)
        for name in SALES_TABLES:
            assert_same_rows(actual[name], expected[name])


def _without_generated_values(tables):
    """Normalize generated rowguids and address ids so that tables can be compared.

    New address ids are replaced with the street address, which also verifies that links reference the right address.
    """
    street_by_id = {
        row["address_id"]: row["address_line1"] for row in tables["addresses"]
    }

    def normalize(row):
        if row["modified_date"] != MERGE_TIMESTAMP:
            return row
        return (
            row
            | UPDATED_AUDIT_FIELDS
            | (
                {"address_id": street_by_id[row["address_id"]]}
                if "address_id" in row
                else {}
            )
        )

    return {
        name: [normalize(row).values() for row in rows] for name, rows in tables.items()
    }
