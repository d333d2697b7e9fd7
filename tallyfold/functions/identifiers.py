"""Deterministic identifiers derived from column values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_based_uuid(*parts: Column | str) -> Column:
    """Generate a deterministic version 3 UUID from `parts`.

    Unlike a random UUID, it is stable across task retries.
    """
    fields = [
        (F.col(part) if isinstance(part, str) else part).alias(f"p{i}")
        for i, part in enumerate(parts)
    ]
    digest = F.md5(F.to_json(F.struct(*fields)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def format_key(key_columns: Sequence[str]) -> Column:
    """Concatenate the key columns into a '|'-delimited string."""
    return F.concat_ws("|", *[F.col(name).cast("string") for name in key_columns])
