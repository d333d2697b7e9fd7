"""Small input tables for tests. All names, addresses and malformed values are synthetic."""

import random
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyfold.plans.regional.queries import COUNTRY, COUNTY, STATE

DEFAULT_TIMESTAMP = datetime(2020, 1, 1)

DIRTY_NUMBERS = (
    *(
        None,
        "",
        "  ",
        "0",
        "00",
        "007",
        "-5",
        "+5",
        " 12",
        "12 ",
        " -3 ",
        "+ 4",
        "--2",
        "12\n",
        "\t7",
    ),
    *("0.33", "12.0", "1e3", "1,000", "N/A", "NULL", "٣", "４２", '"9", roughly', "\\"),
    *("2147483648", "9223372036854775808", "-9223372036854775809", "0" * 30 + "6"),
)
DIRTY_DATES = (
    None,
    "",
    "2021-02-30",
    "2021-3-4",
    "2021-03-4 ",
    " 2021-03-04",
    "2021-03-04T00:00",
    "20210304",
)


def make_edge_case_regional_tables(seed=1):
    """Generate the four regional tables with many nulls, duplicates and malformed values.

    The fact table is skewed: a third of its rows share one key.
    """
    rng = random.Random(seed)

    def random_number(upper_bound):
        return (
            rng.choice(DIRTY_NUMBERS)
            if rng.random() < 0.6
            else str(rng.randrange(upper_bound))
        )

    countries = (
        COUNTRY,
        COUNTRY,
        COUNTRY.upper() + " ",
        " " + COUNTRY,
        'Côte "d", Ør',
        "",
        None,
    )
    states = (STATE, STATE, STATE.lower() + "  ", "01", "", " ", None)
    counties = (COUNTY, COUNTY.upper(), "Oak", "oak ", "Écluse", "", "", "  ", None)
    index = [
        ("VM", COUNTRY, "", ""),
        ("VM", COUNTRY.upper(), " ", "Oak"),
        ("NA", "Norlandia", "", None),
    ]
    index += [
        (f"K{n}", rng.choice(countries), rng.choice(states), rng.choice(counties))
        for n in range(70)
    ]
    index += rng.sample(index, 8) + [
        (key, "Elsewhere", STATE, "Oak") for key, *_ in rng.sample(index, 5)
    ]
    keys = [*sorted({row[0] for row in index}), "", "vm", "VM ", "unlisted"]

    def sample_keys():
        return ["VM", "NA", *rng.sample(keys, 68), *rng.sample(keys, 6)]

    def random_population():
        return random_number(90) if rng.random() < 0.08 else str(rng.randrange(1, 900))

    facts = []
    for _ in range(1500):
        day = date(2021, 7, 20) + timedelta(rng.randrange(100))
        report_date = (
            rng.choice(DIRTY_DATES) if rng.random() < 0.08 else day.isoformat()
        )
        loaded_at = datetime(
            day.year, day.month, day.day, rng.choice((0, 6))
        ) + timedelta(rng.choice((1, 2, 3, 17, 45)))
        key = "VM" if rng.random() < 1 / 3 else rng.choice(keys)
        facts.append(
            (
                key,
                report_date,
                random_number(9),
                random_number(3),
                random_number(3),
                random_number(4),
                rng.choice(("lab", "", None)),
                loaded_at,
            )
        )
    facts += rng.sample(facts, 60)
    facts += [(*row[:-1], row[-1] + timedelta(40)) for row in rng.sample(facts, 60)]
    return {
        "location_index": index,
        "location_geography": [
            (key, *rng.choices(("1.5", "-2,25", " 3", "", None), k=2))
            for key in sample_keys()
        ],
        "location_demographics": [
            (key, *(random_population() for _ in range(12))) for key in sample_keys()
        ],
        "epidemiology": facts,
    }


def make_edge_case_sales_tables(seed=1, num_people=90, num_requests=130):
    """Generate the sales tables and merge requests with many chained merges, conflicts and orphaned foreign keys.

    The data is skewed: one salesperson is a hot key among the merge targets.
    """
    rng = random.Random(seed)
    ids = [-4, 0, *range(2, num_people - 1), 2**60 + 1]
    hot_id = ids[5]

    def random_person_id():
        return rng.choice((None, 999, hot_id, hot_id, hot_id, *rng.choices(ids, k=9)))

    def make_audit_fields():
        return str(uuid.UUID(int=rng.getrandbits(128), version=4)), DEFAULT_TIMESTAMP

    def random_amount():
        return Decimal(rng.randrange(-20_000, 900_000)) / 10_000

    def random_date(step_days, num_steps):
        return date(2022, 1, 1) + timedelta(step_days * rng.randrange(num_steps))

    def random_emails():
        templates = ("p{}@corp.example", " P{}@CORP.example ", "desk@corp.example", "")
        return [
            rng.choice(templates).format(rng.randrange(num_people // 2)) or None
            for _ in range(rng.randrange(5))
        ]

    def make_entity(entity_id, entity_type):
        emails = rng.choice((None, random_emails(), random_emails(), random_emails()))
        return (
            entity_id,
            entity_type,
            f"Name {entity_id % 40}",
            random_date(400, 9),
            rng.choice((0, 1, None)),
            emails,
            random_person_id(),
            *make_audit_fields(),
        )

    def make_request(index):
        source = rng.choice(
            (
                None,
                999,
                *rng.choices(
                    [person_id for person_id in ids if person_id != hot_id], k=25
                ),
            )
        )
        target = source if rng.random() < 0.05 else random_person_id()
        address = (
            f"{index} Made-up Road",
            rng.choice((None, "")),
            "Town",
            7,
            "007",
            None,
        )
        return (
            3 * index - 20,
            source,
            target,
            *address,
            rng.choice((None, *rng.choices((1, 2, 3), k=15))),
        )

    def sample_distinct(num_draws, make_key):
        return sorted({make_key() for _ in range(num_draws)})

    links = sample_distinct(
        num_people,
        lambda: (
            rng.choice([*ids, 500, 501]),
            rng.randrange(5 * num_people),
            rng.randrange(1, 4),
        ),
    )
    assignments = sample_distinct(
        2 * num_people,
        lambda: (rng.choice([*ids, 999]), rng.randrange(4), random_date(30, 12)),
    )
    quotas = sample_distinct(
        4 * num_people, lambda: (rng.choice([*ids, 999]), random_date(50, 8))
    )
    return {
        "merge_requests": [make_request(n) for n in range(num_requests)],
        "salespeople": [
            (
                person_id,
                *(rng.choice((None, random_amount())) for _ in range(4)),
                DEFAULT_TIMESTAMP,
            )
            for person_id in ids
        ],
        "business_entities": [
            make_entity(person_id, rng.choice(["employee"] * 9 + ["store", "Store"]))
            for person_id in ids[1:]
        ]
        + [make_entity(500 + n, "store") for n in range(num_people)],
        "order_headers": [
            (
                order_id,
                random_person_id(),
                random_date(1, 480),
                random_amount(),
                None,
                DEFAULT_TIMESTAMP,
            )
            for order_id in range(8 * num_people)
        ],
        "addresses": [
            (
                address_id,
                "1 Made-up Way",
                None,
                "Town",
                1,
                "01",
                None,
                *make_audit_fields(),
            )
            for address_id in range(4 * num_people)
        ],
        "entity_addresses": [(*link, *make_audit_fields()) for link in links],
        "territory_history": [
            (
                *key,
                rng.choice((None, key[2] + timedelta(30 * rng.randrange(-1, 4)))),
                *make_audit_fields(),
            )
            for key in assignments
        ],
        "quota_history": [
            (
                *key,
                rng.choice((Decimal(0), random_amount(), random_amount())),
                *make_audit_fields(),
            )
            for key in quotas
        ],
    }


def make_small_regional_tables():
    """Return eight locations and thirteen fact rows, few enough to compute expected results by hand."""
    locations = [
        ("AA", "Avalon", "", "", "800", "30", "20", "7"),
        ("AA_N", "Avalon", "N", "", "96", "1", "1", "1"),
        ("AA_S", "Avalon", "S", "", "100", "10", "5", "5"),
        ("AA_N_1", "Avalon", "N", "O'Pine", "9", "1", "1", "1"),
        ("AA_N_2", "Avalon", "N", "Oak", "50", "5", "5", ""),
        ("NA", "Borvia", "", "", "", "1", "1", "1"),
        ("CC", "Cedonia", "", "", "100", "1", "1", "1"),
        ("ZZ", "Zembla", None, None, "10", "1", "1", "1"),
    ]
    facts = [
        ("AA", "2020-12-31", "20", "1", "", "100"),
        ("AA", "2021-01-01", "12", "0", "", ""),
        ("AA", "2021-01-02", "-5", "2", "", ""),
        ("AA", "2021-01-03", "0", "", "", "0"),
        ("AA", "2021-01-04", "-3", "", "", ""),
        ("AA", "2021-01-05", "", "", "4", ""),
        ("AA_N", "2021-01-01", "3", "2", "0.5", ""),
        ("AA_S", "2021-01-01", "0", "1", "", "9"),
        ("AA_N_1", "2021-01-01", "2", "7", "", ""),
        ("AA_N_2", "2021-01-01", "1", "0", "", ""),
        ("NA", "2021-01-01", "007", "", "", ""),
        ("CC", "2021-01-01", "+5", "", "1", ""),
        ("QQ", "2021-01-01", "5", "0", "", ""),
    ]
    return {
        "location_index": [row[:4] for row in locations],
        "location_geography": [
            (row[0], "1.5", "2.25") for row in locations if row[0] != "CC"
        ],
        "location_demographics": [
            (row[0], row[4], *[""] * 8, *row[5:]) for row in locations
        ],
        "epidemiology": [(*row, "lab", datetime(2021, 2, 1)) for row in facts],
    }


def make_small_sales_tables():
    """Return sales tables with a request to merge salesperson 1 into 2. Salesperson 3's rows must not change."""
    audit_fields = ("old", DEFAULT_TIMESTAMP)
    return {
        "merge_requests": [
            (1, 1, 2, "9 Made-up Road", None, "Town", 20, "01411", None, 2)
        ],
        "salespeople": [
            (1, Decimal(300), Decimal(20), Decimal("1000.5"), None, DEFAULT_TIMESTAMP),
            (2, None, Decimal(5), Decimal("200.25"), Decimal(70), DEFAULT_TIMESTAMP),
            (3, None, None, None, None, DEFAULT_TIMESTAMP),
        ],
        "business_entities": [
            *[
                (
                    n,
                    "employee",
                    "Ann Berg",
                    None,
                    1,
                    [f"ann{n}@corp.example"],
                    None,
                    *audit_fields,
                )
                for n in (1, 2, 3)
            ],
            (51, "store", "Depot", None, None, None, 1, *audit_fields),
            (52, "store", "Outlet", None, None, None, 3, *audit_fields),
        ],
        "order_headers": [
            (order_id, person_id, date(2020, 2, 1), Decimal(1), None, DEFAULT_TIMESTAMP)
            for order_id, person_id in enumerate((1, 2, 3, None))
        ],
        "addresses": [
            (address_id, "1 Made-up Way", None, "Town", 1, "01", None, *audit_fields)
            for address_id in (10, 11, 12)
        ],
        "entity_addresses": [
            (1, 12, 2, *audit_fields),
            (2, 11, 3, *audit_fields),
            (3, 10, 2, *audit_fields),
        ],
        "territory_history": [
            (1, 4, date(2019, 1, 1), None, *audit_fields),
            (2, 8, date(2019, 6, 1), None, *audit_fields),
        ],
        "quota_history": [
            (1, date(2020, 1, 1), Decimal(10), *audit_fields),
            (1, date(2020, 4, 1), Decimal(20), *audit_fields),
            (2, date(2020, 4, 1), Decimal(99), *audit_fields),
        ],
    }
