"""Detect duplicate salespeople with a record linkage model trained on past merge requests."""

from collections.abc import Sequence
from itertools import chain, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.graphs import connected_components
from tallyfold.operators.joins import flag_matches, lookup
from tallyfold.operators.regression import fit_logistic
from tallyfold.operators.relational import last_per_key
from tallyfold.plans.merge.duplicates import (
    extract_personal_emails,
    filter_salesperson_entities,
)
from tallyfold.plans.merge.effects import PERSON
from tallyfold.plans.merge.validation import screen_requests
from tallyfold.session import materialize

# Accented Latin letters and their ASCII equivalents.
_ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiinoooooouuuuyy"

# Two records are compared if they match on all columns of any of these keys. Each key tolerates different
# errors: an abbreviated given name, a mistyped family name, a wrong birth date, a new email address.
BLOCKING_KEYS = (
    ("given", "family", "birth_date"),
    ("given", "birth_date"),
    ("family", "birth_date"),
    ("login", "birth_date"),
    ("given", "family"),
    ("given", "login"),
    ("family", "login"),
)
# Blocks larger than this are oversized and are split into sub-blocks on additional columns.
MAX_SMALL_BLOCK_SIZE = 32
SUB_BLOCKING_COLUMNS = ("name", "birth_date", "login")

_PAIR_FEATURES = (
    "try_divide(levenshtein(a.name, b.name), greatest(length(a.name), length(b.name)))",
    "a.given = b.given OR left(a.given, 1) = b.given OR a.given = left(b.given, 1)",
    "a.family = b.family",
    "a.login = b.login",
    "a.birth_date = b.birth_date",
    "arrays_overlap(a.emails, b.emails)",
    "a.birth_date = b.birth_date AND arrays_overlap(a.emails, b.emails)",
    "ln(smallest_block)",
)


def propose_merges(
    requests: DataFrame, salespeople: DataFrame, entities: DataFrame
) -> DataFrame:
    """Propose merges of `from_id` into `to_id`, with both names and a `score`: the merge rate of similar pairs.

    A candidate pair is a positive example if past requests connect it. The other pairs are unlabeled, a mix
    of non-matches and undetected duplicates. A pair is therefore more likely than not a duplicate once it
    reaches half the mean score of the known duplicates (Elkan and Noto, "Learning Classifiers from Only
    Positive and Unlabeled Data", 2008). Each source is proposed at most once, and sources of past requests
    are excluded.
    """
    past_merges = materialize(
        screen_requests(requests, salespeople)
        .filter("status IS NULL")
        .select("from_id", "to_id")
    )
    people = _normalize_people(filter_salesperson_entities(salespeople, entities))
    people = lookup(
        people, connected_components(past_merges).toDF(PERSON, "merged_group"), [PERSON]
    )
    people = materialize(
        flag_matches(
            people, past_merges.selectExpr(f"from_id AS {PERSON}"), "is_source"
        )
    )
    features = {
        f"evidence_{i}": F.expr(f"coalesce(double({feature_sql}), 0)")
        for i, feature_sql in enumerate(_PAIR_FEATURES)
    }
    pairs = materialize(
        _generate_candidate_pairs(people)
        .withColumns(features)
        .withColumns(
            {
                "source": F.expr("if(a.is_source, b, a)"),
                "target": F.expr("if(a.is_source, a, b)"),
            }
        )
        .selectExpr(
            f"source.{PERSON} AS from_id",
            f"target.{PERSON} AS to_id",
            "source.entity_name AS from_name",
            "target.entity_name AS to_name",
            "source.is_source",
            "coalesce(a.merged_group = b.merged_group, false) AS known",
            *features,
        )
    )
    scored_pairs = pairs.withColumn(
        "score", fit_logistic(pairs, list(map(F.col, features)), F.col("known"))
    )
    mean_positive_score = (
        scored_pairs.filter("known").agg(F.avg("score")).first()[0] or 1.0
    )
    likely_duplicates = scored_pairs.filter("NOT known AND NOT is_source").filter(
        F.col("score") >= mean_positive_score / 2
    )
    proposals = likely_duplicates.select(
        "from_id", "to_id", "from_name", "to_name", "score"
    )
    return last_per_key(proposals, ["from_id"], ["score"])


def _normalize_people(people: DataFrame) -> DataFrame:
    """Normalize names and add personal `emails` and `login`, the email local part up to its first digit."""
    unaccented_name = F.translate(
        F.lower("entity_name"), _ACCENTED_CHARS, _UNACCENTED_CHARS
    )
    reordered_name = F.regexp_replace(unaccented_name, r"(?s)^([^,]*),(.*)$", "$2 $1")
    normalized_name = F.nullif(
        F.trim(F.regexp_replace(reordered_name, r"\P{L}+", " ")), F.lit("")
    )
    emails_by_person = (
        extract_personal_emails(people)
        .groupBy(PERSON)
        .agg(
            F.collect_list("email").alias("emails"),
            F.expr("min(regexp_substr(email, '^[^0-9@]+'))").alias("login"),
        )
    )
    return (
        people.select(
            PERSON, "entity_name", "birth_date", normalized_name.alias("name")
        )
        .withColumns(
            {
                "given": F.substring_index("name", " ", 1),
                "family": F.substring_index("name", " ", -1),
            }
        )
        .join(emails_by_person, PERSON, "left")
    )


def _generate_candidate_pairs(people: DataFrame) -> DataFrame:
    """Return pairs of records `a` and `b` that share a blocking key or a personal email address.

    Small blocks are compared pairwise. An oversized block is split on each combination of
    `SUB_BLOCKING_COLUMNS`, and the sub-blocks are treated as blocks. Members of an oversized block are also
    compared with its lowest id, which represents them all when they match on every column. The pair count
    therefore grows linearly with the number of people, even if a third of them have the same name.
    """
    key_exprs = [_block_key_sql(str(i), key) for i, key in enumerate(BLOCKING_KEYS)]
    block_sql = f"explode(array_compact(concat(array({', '.join(key_exprs)}), coalesce(emails, array())))) AS block"
    members = materialize(
        _with_block_sizes(
            people.selectExpr(f"{PERSON} AS a_id", *SUB_BLOCKING_COLUMNS, block_sql)
        )
    )
    sub_block_keys = chain.from_iterable(
        combinations(SUB_BLOCKING_COLUMNS, n + 1)
        for n in range(len(SUB_BLOCKING_COLUMNS))
    )
    sub_block_sql = ", ".join(
        f"to_json(struct(block, {i} AS split, {', '.join(key)}))"
        for i, key in enumerate(sub_block_keys)
    )
    is_oversized = F.col("size") > MAX_SMALL_BLOCK_SIZE
    sub_block_members = members.filter(is_oversized).selectExpr(
        "a_id", f"explode(array({sub_block_sql})) AS block"
    )
    members = members.drop(*SUB_BLOCKING_COLUMNS).unionByName(
        materialize(_with_block_sizes(sub_block_members))
    )
    small_block_members = members.filter(~is_oversized)
    small_block_pairs = small_block_members.join(
        small_block_members.selectExpr("block", "a_id AS b_id"), "block"
    )
    pairs = (
        small_block_pairs.unionByName(
            members.filter(is_oversized).withColumn("b_id", F.col("lowest_id"))
        )
        .filter("a_id > b_id")
        .groupBy("a_id", "b_id")
        .agg(F.min("size").alias("smallest_block"))
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            people.selectExpr(f"{PERSON} AS {side}_id", f"struct(*) AS {side}"),
            [f"{side}_id"],
        )
    return pairs


def _block_key_sql(prefix: str, key_columns: Sequence[str]) -> str:
    return f"if({' OR '.join(f'{column} IS NULL' for column in key_columns)}, NULL, concat_ws('|', {prefix}, {', '.join(key_columns)}))"


def _with_block_sizes(members: DataFrame) -> DataFrame:
    block_stats = members.groupBy("block").agg(
        F.min("a_id").alias("lowest_id"), F.count("*").alias("size")
    )
    return lookup(members, block_stats.filter("size > 1"), ["block"], "inner")
