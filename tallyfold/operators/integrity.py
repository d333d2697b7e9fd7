"""Validation of primary key and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.relational import group_sum, union_by_name

Tables = Mapping[str, DataFrame]
Violations = dict[tuple[str, str], int]
# Maps the first column of each key to check to a DataFrame of the values to check, or to None for all values.
# The caller must have measured that each DataFrame is small enough to broadcast.
Scope = Mapping[str, DataFrame | None]


@dataclass(frozen=True)
class ForeignKey:
    """A nullable reference from `table.column` to the single-column key of `parent`, for rows matching `where`."""

    table: str
    column: str
    parent: str
    where: str = "true"


@dataclass(frozen=True)
class Constraints:
    """The primary key columns of each table, and the foreign keys between the tables."""

    keys: Mapping[str, Sequence[str]]
    foreign_keys: Sequence[ForeignKey]


class IntegrityError(RuntimeError):
    """Raised when a change would add constraint violations. `attempted` holds the tables with the change applied."""

    def __init__(self, before: Violations, after: Violations, attempted: Tables):
        self.attempted = attempted
        new_violations = [
            f"{rule} in {table} ({count - before[table, rule]} more)"
            for (table, rule), count in after.items()
            if count > before[table, rule]
        ]
        super().__init__(
            f"The change is refused, because violations would grow: {'; '.join(new_violations)}."
        )


def check_integrity(
    tables: Tables, constraints: Constraints, scope: Scope | None = None
) -> DataFrame:
    """Count `violations` per `table_name` and `rule`, including zeros, for all keys or those in `scope`.

    `duplicate_key` counts the key values that occur in more than one row. `orphan` counts the rows
    whose foreign key has no matching parent row.
    """
    rules = [(name, "duplicate_key") for name in constraints.keys]
    rules += [(fk.table, "orphan") for fk in constraints.foreign_keys]
    spark = next(iter(tables.values())).sparkSession
    zero_counts = spark.sql(
        f"SELECT {_stack_violations_sql([(*rule, '0L') for rule in rules])}"
    )
    violation_dfs = [
        _check_key(tables, name, constraints, scope and scope[key[0]])
        for name, key in constraints.keys.items()
        if scope is None or key[0] in scope
    ]
    return group_sum(
        union_by_name([zero_counts, *violation_dfs]),
        ["table_name", "rule"],
        ["violations"],
    )


def count_violations(
    tables: Tables, constraints: Constraints, scope: Scope | None = None
) -> Violations:
    """Collect the result of `check_integrity` into a dictionary keyed by table and rule."""
    rows = check_integrity(tables, constraints, scope).collect()
    return {(table, rule): count for table, rule, count in sorted(rows)}


def assert_no_new_violations(
    before: Tables, after: Tables, constraints: Constraints, scope: Scope
) -> None:
    """Raise `IntegrityError` if a change to the keys in `scope` adds violations. Existing violations are allowed."""
    after_counts = count_violations(after, constraints, scope)
    if any(after_counts.values()):
        before_counts = count_violations(before, constraints, scope)
        if any(count > before_counts[rule] for rule, count in after_counts.items()):
            raise IntegrityError(before_counts, after_counts, after)


def _check_key(
    tables: Tables, name: str, constraints: Constraints, scope_df: DataFrame | None
) -> DataFrame:
    """Return the violations of one table's primary key and of all foreign keys that reference it.

    The checks share one aggregation: each row emits the key value that it holds or references, so a hot
    key with millions of references is partially aggregated before the shuffle.
    """
    key = constraints.keys[name]
    key_dfs = [tables[name].selectExpr(*key, "1 AS holders")]
    checks = [(name, "duplicate_key", "bigint(holders > 1)")]
    for index, fk in enumerate(constraints.foreign_keys):
        if fk.parent == name:
            child_df = tables[fk.table].filter(
                f"{fk.column} IS NOT NULL AND ({fk.where})"
            )
            key_dfs.append(
                child_df.selectExpr(
                    f"{fk.column} AS {key[0]}", f"1 AS pointers_{index}"
                )
            )
            checks.append(
                (fk.table, "orphan", f"if(holders IS NULL, pointers_{index}, 0)")
            )
    occurrences = union_by_name(key_dfs)
    if scope_df is not None:
        occurrences = occurrences.join(F.broadcast(scope_df), key[0], "left_semi")
    key_counts = group_sum(occurrences, key, occurrences.columns[len(key) :])
    return key_counts.filter("holders IS DISTINCT FROM 1").selectExpr(
        _stack_violations_sql(checks)
    )


def _stack_violations_sql(rows: Sequence[tuple[str, str, str]]) -> str:
    values = ", ".join(f"'{table}', '{rule}', {count}" for table, rule, count in rows)
    return f"stack({len(rows)}, {values}) AS (table_name, rule, violations)"
