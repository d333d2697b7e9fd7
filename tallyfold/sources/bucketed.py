"""Catalog tables bucketed by a single key, Spark's counterpart to an index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_bucketed_table(
    df: DataFrame, name: str, key: str, num_buckets: int, path: str
) -> None:
    """Save `df` as the new table `name` at `path`, bucketed and sorted by `key`, with rows and columns unchanged.

    A filter on one key value then reads one bucket, and tables with equal bucket counts join without a shuffle.
    """
    # Rebalancing on the bucket ID keeps the file count low while letting several tasks write a skewed bucket.
    rebalanced = df.withColumn("_bucket", F.pmod(F.hash(key), F.lit(num_buckets))).hint(
        "rebalance", "_bucket"
    )
    rebalanced.drop("_bucket").write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
        name, "parquet", path=path
    )
