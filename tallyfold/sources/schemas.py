"""Required columns and types for each input table. Tables may have additional columns."""

COUNT_COLUMNS = ("new_confirmed", "new_deceased", "new_recovered", "new_tested")
AGE_BANDS = (
    "population_age_00_09",
    "population_age_10_19",
    "population_age_20_29",
    "population_age_30_39",
    "population_age_40_49",
    "population_age_50_59",
    "population_age_60_69",
    "population_age_70_79",
    "population_age_80_and_older",
)
SENIOR_BANDS = AGE_BANDS[-3:]
POPULATION_COLUMNS = ("population", "population_female", "population_male", *AGE_BANDS)

# The four CSV extracts for regional reporting. All columns are strings.
EXTRACT_COLUMNS = {
    "location_index": (
        "location_key",
        "country_name",
        "subregion1_code",
        "subregion2_name",
    ),
    "location_geography": ("location_key", "latitude", "longitude"),
    "location_demographics": ("location_key", *POPULATION_COLUMNS),
    "epidemiology": ("location_key", "report_date", *COUNT_COLUMNS, "reporter"),
}
REGIONAL_TABLES = tuple(EXTRACT_COLUMNS)
LOCATION_TABLES = ("location_index", "location_geography", "location_demographics")

MONEY = "decimal(19,4)"
MONEY_TOTAL = "decimal(29,4)"
AMOUNT_COLUMNS = ("sales_quota", "bonus", "sales_ytd", "sales_last_year")
ADDRESS_FIELDS = {
    "address_line1": "string",
    "address_line2": "string",
    "city": "string",
    "state_province_id": "bigint",
    "postal_code": "string",
    "spatial_location": "string",
}
_STAMPS = {"rowguid": "string", "modified_date": "timestamp_ntz"}

COLUMN_TYPES = {
    **{
        name: dict.fromkeys(EXTRACT_COLUMNS[name], "string") for name in LOCATION_TABLES
    },
    "epidemiology": {
        **dict.fromkeys(EXTRACT_COLUMNS["epidemiology"], "string"),
        "loaded_at": "timestamp_ntz",
    },
    "merge_requests": {
        "request_id": "bigint",
        "from_id": "bigint",
        "to_id": "bigint",
        **ADDRESS_FIELDS,
        "address_type_id": "bigint",
    },
    "salespeople": {
        "business_entity_id": "bigint",
        **dict.fromkeys(AMOUNT_COLUMNS, MONEY),
        "modified_date": "timestamp_ntz",
    },
    "business_entities": {
        "business_entity_id": "bigint",
        "entity_type": "string",
        "entity_name": "string",
        "birth_date": "date",
        "current_flag": "int",
        "email_addresses": "array<string>",
        "sales_person_id": "bigint",
        **_STAMPS,
    },
    "order_headers": {
        "sales_order_id": "bigint",
        "sales_person_id": "bigint",
        "order_date": "date",
        "total_due": MONEY,
        "order_note": "string",
        "modified_date": "timestamp_ntz",
    },
    "addresses": {"address_id": "bigint", **ADDRESS_FIELDS, **_STAMPS},
    "entity_addresses": {
        "business_entity_id": "bigint",
        "address_id": "bigint",
        "address_type_id": "bigint",
        **_STAMPS,
    },
    "territory_history": {
        "business_entity_id": "bigint",
        "territory_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        **_STAMPS,
    },
    "quota_history": {
        "business_entity_id": "bigint",
        "quota_date": "date",
        "sales_quota": MONEY,
        **_STAMPS,
    },
}


def get_schema(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMN_TYPES[table].items()
    )
