"""Corpus table readers and the edge-case rules shared by all document operators.

- Rows with a null `doc_id` are dropped.
- Null text is treated as an empty string.
- Each text is processed in full by a single task, so task memory scales with the longest text.
- Every remaining row is a separate document, even if its ID or the entire row is duplicated.
- Extra columns never affect the result, regardless of their names.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.sources.tables import require_columns, get_table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and validate that it has the required columns."""
    path = get_table_path(data_dir, name)
    df = spark.read.parquet(path)
    require_columns(path, df.columns, REQUIRED_COLUMNS[name])
    return df


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string and replace nulls with an empty string, keeping the column name."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def select_document_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text` and any `extra_columns`, dropping null IDs and replacing null text with ""."""
    return docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("bigint"), text_or_empty(), *extra_columns
    )


def validate_shingle_params(shingle_words: int, threshold: float) -> Fraction:
    """Validate the shingle size and threshold, and return the threshold as a fraction for exact comparisons."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
        )
    return Fraction(threshold).limit_denominator(10**6)
