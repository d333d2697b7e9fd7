"""Identify merge candidates by matching salespeople on email address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.graphs import connected_components
from tallyfold.operators.joins import lookup
from tallyfold.plans.merge.effects import PERSON

# An email used by more salespeople than this is treated as a shared mailbox, not as evidence of a duplicate.
MAX_PEOPLE_PER_EMAIL = 10


def filter_salesperson_entities(
    salespeople: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return the business entities that are salespeople."""
    return entities.join(salespeople, PERSON, "left_semi")


def extract_personal_emails(people: DataFrame) -> DataFrame:
    """Return one row per person and trimmed, lowercased `email` with its `first_holder`, excluding shared mailboxes."""
    normalized_emails = F.array_distinct(
        F.transform("email_addresses", lambda email: F.lower(F.trim(email)))
    )
    emails = people.select(PERSON, F.explode(normalized_emails).alias("email")).filter(
        "email <> ''"
    )
    personal_emails = (
        emails.groupBy("email")
        .agg(F.min(PERSON).alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") <= MAX_PEOPLE_PER_EMAIL)
    )
    return lookup(emails, personal_emails, ["email"], "inner")


def find_duplicate_groups(salespeople: DataFrame, entities: DataFrame) -> DataFrame:
    """Group salespeople who share a personal email, directly or transitively. `group_id` is the lowest member ID."""
    emails = extract_personal_emails(filter_salesperson_entities(salespeople, entities))
    # An edge from each person to the email's `first_holder` connects them all without generating every pair.
    members = connected_components(
        emails.filter("holders > 1").select(PERSON, "first_holder")
    ).toDF(PERSON, "group_id")
    return lookup(
        members,
        members.groupBy("group_id").agg(F.count("*").alias("group_size")),
        ["group_id"],
    )
