"""Regional tables bucketed by location key, and the reports served from them."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.plans.regional.facts import drop_empty_facts
from tallyfold.plans.regional.sql_access import create_report_functions
from tallyfold.session import run_concurrently
from tallyfold.sources.bucketed import write_bucketed_table
from tallyfold.sources.schemas import LOCATION_TABLES, REGIONAL_TABLES
from tallyfold.sources.tables import Tables


@dataclass(frozen=True)
class BucketedTables:
    """Staging tables stored as catalog tables named `<prefix><table>`, bucketed and sorted by location key."""

    spark: SparkSession
    prefix: str
    folder: str

    def write(self, tables: Tables, buckets: int) -> None:
        """Create the four tables. Choose `buckets` so that each location table bucket fits in one task."""

        def write_table(name: str) -> None:
            write_bucketed_table(
                tables[name],
                self.prefix + name,
                "location_key",
                buckets,
                f"{self.folder}/{name}",
            )

        run_concurrently(self.spark, write_table, REGIONAL_TABLES)

    def write_for_reporting(self, tables: Tables, buckets: int) -> None:
        """Create the tables like `write`, but drop empty facts, which no report uses."""
        self.write(
            {**tables, "epidemiology": drop_empty_facts(tables["epidemiology"])},
            buckets,
        )

    def table(self, name: str) -> DataFrame:
        """Read a bucketed table. `bucket_join` can join any two of these tables without a shuffle."""
        return self.spark.table(self.prefix + name)

    def facts_for_summing(self) -> DataFrame:
        """Read the facts as plain Parquet files, ignoring bucketing, to avoid skew.

        A bucketed scan assigns each bucket to one task, and a hot key may hold a third of the facts. A file scan
        splits by size, and the sorted files aggregate to about one row per key before joining the bucketed tables.
        """
        return self.spark.read.schema(self.table("epidemiology").schema).parquet(
            f"{self.folder}/epidemiology"
        )

    def rows_of(self, name: str, location_key: str) -> DataFrame:
        """Return the rows for one location key. Bucket pruning limits the scan to a single bucket."""
        return self.table(name).filter(F.col("location_key") == location_key)

    def serve_reports(self) -> None:
        """Register the three reports as SQL functions that read only these tables and use bucketed joins."""
        tables = {name: self.table(name) for name in LOCATION_TABLES} | {
            "epidemiology": self.facts_for_summing()
        }
        metadata = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(?)", [self.prefix + "location_index"]
        )
        create_report_functions(
            self.spark,
            tables,
            int(metadata.filter("col_name = 'Num Buckets'").first().data_type),
        )

    def join_sizes(self) -> DataFrame:
        """Return the join cardinality and the first and last load time for each key present in all four tables."""
        fact_stats = (
            self.facts_for_summing()
            .groupBy("location_key")
            .agg(
                F.count("*").alias("epidemiology"),
                F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )
        counts = [
            self.table(name).groupBy("location_key").agg(F.count("*").alias(name))
            for name in LOCATION_TABLES
        ]
        joined = reduce(
            lambda left, right: left.join(right, "location_key"), [*counts, fact_stats]
        )
        return joined.selectExpr(
            "location_key",
            f"{' * '.join(REGIONAL_TABLES)} AS joined_rows",
            "first_loaded_at",
            "last_loaded_at",
        )
