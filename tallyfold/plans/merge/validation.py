"""Validate merge requests and assign a rejection reason to those that cannot run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import lookup, prefilter
from tallyfold.operators.relational import union_by_name
from tallyfold.session import materialize, materialize_as_table
from tallyfold.sources.tables import Tables

VALIDATION_TABLES = ("salespeople", "entity_addresses", "territory_history")
ASSIGNMENT_KEY = ("territory_id", "start_date")


def screen_requests(requests: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Add a `status` column: 'invalid', 'self_merge', or null if the request is valid in isolation."""
    screened = requests
    for id_column in ("from_id", "to_id"):
        known_ids = salespeople.selectExpr(
            f"business_entity_id AS {id_column}", f"true AS _{id_column}"
        )
        screened = lookup(screened, known_ids, [id_column])
    return screened.selectExpr(
        "* EXCEPT (_from_id, _to_id)",
        """CASE WHEN _from_id IS NULL OR _to_id IS NULL OR address_type_id IS NULL THEN 'invalid'
                WHEN from_id = to_id THEN 'self_merge' END AS status""",
    )


def address_sharers(links: DataFrame) -> DataFrame:
    """Return links to addresses used by multiple entities. Merging one away would orphan the others' links."""
    shared_addresses = (
        links.groupBy("address_id")
        .agg(F.expr("min(business_entity_id) <> max(business_entity_id) AS is_shared"))
        .filter("is_shared")
    )
    return lookup(links, shared_addresses, ["address_id"], "left_semi")


def filter_validation_tables(tables: Tables, *person_ids: int | None) -> Tables:
    """Filter `VALIDATION_TABLES` to the rows needed to validate requests among a small set of `person_ids`."""
    filtered_tables = {
        name: tables[name].filter(F.col("business_entity_id").isin(*person_ids))
        for name in VALIDATION_TABLES
    }
    links = prefilter(
        tables["entity_addresses"],
        filtered_tables["entity_addresses"].select("address_id"),
    )
    return filtered_tables | {"entity_addresses": links}


def validate_requests(requests: DataFrame, tables: Tables) -> DataFrame:
    """Add a `status` column: 'accepted', or the first of these checks that the request fails.

    invalid          an id is null or not a salesperson id, or the address type is missing
    self_merge       source and target are the same
    repeated_source  an earlier request has the same source
    chained          the source is another request's target
    shared_address   one of the source's addresses is also linked to another entity
    territory_clash  the target, or an earlier source for that target, has one of the source's assignments

    Each check considers only requests that passed the previous checks. Accepted requests can run as one batch.
    """
    screened = screen_requests(requests, tables["salespeople"])
    statuses = _assign_request_status(screened, tables).selectExpr(
        "request_id", "status AS _verdict"
    )
    return materialize(
        screened.join(statuses, "request_id", "left").selectExpr(
            "* EXCEPT (status, _verdict)",
            "coalesce(status, _verdict, 'repeated_source') AS status",
        )
    )


def get_accepted_requests(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return the requests that `validate_requests` accepts."""
    return materialize(
        _assign_request_status(
            screen_requests(requests, tables["salespeople"]), tables
        ).filter("status = 'accepted'")
    )


def _assign_request_status(screened: DataFrame, tables: Tables) -> DataFrame:
    """Return each source's first valid request with its `status`."""
    person_roles = materialize_as_table(
        _get_person_roles(screened, tables["entity_addresses"])
    )
    # A target's existing assignments get a null request id, which takes precedence over all requests.
    participants = person_roles.filter("is_target OR NOT shares").selectExpr(
        "person AS business_entity_id",
        "if(is_target, person, request.to_id) AS to_id",
        "if(is_target, NULL, request.request_id) AS request_id",
    )
    assignments = lookup(
        tables["territory_history"], participants, ["business_entity_id"], "inner"
    )
    first_assignments = assignments.groupBy("to_id", *ASSIGNMENT_KEY).agg(
        F.expr("if(count(request_id) = count(*), min(request_id), NULL) AS request_id")
    )
    # Count +1 per assignment and -1 if the request is the first to contribute it; a positive sum is a conflict.
    status_inputs = [
        person_roles.selectExpr("request.request_id", "request", "is_target", "shares"),
        assignments.selectExpr("request_id", "1 AS clashes"),
        first_assignments.selectExpr("request_id", "-1 AS clashes"),
    ]
    status_sql = """CASE WHEN bool_or(is_target) THEN 'chained' WHEN bool_or(shares) THEN 'shared_address'
                     WHEN sum(clashes) > 0 THEN 'territory_clash' ELSE 'accepted' END AS status"""
    return (
        union_by_name(status_inputs)
        .filter("request_id IS NOT NULL")
        .groupBy("request_id")
        .agg(F.expr("any_value(request, true) AS request"), F.expr(status_sql))
        .select("request.*", "status")
    )


def _get_person_roles(screened: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per `person` with their first valid `request` and two flags.

    `shares` marks sources with a shared address. `is_target` marks targets of a source's first valid request.
    """
    role_inputs = [
        screened.filter("status IS NULL").selectExpr(
            "from_id", "struct(request_id, * EXCEPT (request_id, status)) AS request"
        ),
        address_sharers(links).selectExpr(
            "business_entity_id AS from_id", "true AS shares"
        ),
    ]
    return (
        union_by_name(role_inputs)
        .groupBy("from_id")
        .agg(F.expr("min(request) AS request"), F.expr("count(shares) > 0 AS shares"))
        .filter("request IS NOT NULL")
        .selectExpr(
            """stack(2, from_id, request, shares, false,
                        request.to_id, NULL, false, true) AS (person, request, shares, is_target)"""
        )
        .groupBy("person")
        .agg(
            *[
                F.expr(f"max({name}) AS {name}")
                for name in ("request", "shares", "is_target")
            ]
        )
    )
