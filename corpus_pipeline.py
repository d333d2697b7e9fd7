"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), where `data_dir` is the directory of the corpus tables, and processes the
full output of the previous stage without truncating texts. All stages but the last preserve their input columns.
Columns other than `doc_id` and `text` may be nullable and have any name. Every stage drops rows with a null `doc_id`,
and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.corpus import read_corpus_table
from tallyfold.llm.decontamination import drop_contaminated
from tallyfold.llm.jaccard_join import drop_near_duplicates
from tallyfold.llm.packing import pack_documents
from tallyfold.llm.quality import ACCEPTED_SCORE, fit_quality_model, quality_score
from tallyfold.llm.suffix_dedup import trim_documents
from tallyfold.session import materialize_as_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality classifier on `labels` and drop the documents it rejects.

    Null text is scored as an empty string, duplicate rows are kept or dropped together, and the threshold is
    inclusive. If there are no labels, all documents are kept.
    """
    model = fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return docs.filter(F.isnotnull("doc_id")).filter(
        quality_score(spark, model) >= ACCEPTED_SCORE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each near-duplicate cluster.

    Null texts and texts with no words are never clustered. Ties on ID are broken by the row's values.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that become empty.

    `n_chars` is recomputed from the trimmed text. Null texts, empty texts and duplicate rows are kept.
    """
    trimmed_df = trim_documents(docs)
    if "n_chars" not in docs.columns:
        return trimmed_df
    return trimmed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows whose text contains at least 80% of a `benchmark` item.

    Null and empty texts never match, and duplicate rows are kept or dropped together. If the benchmark is empty,
    all documents are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each row's chunks with their token IDs and sequence positions.

    A null or empty text yields only the end-of-document token, and duplicate rows are packed separately.
    """
    # Use a smaller word cache than the default because workers still hold memory from the earlier stages.
    return pack_documents(docs, cache_bytes=64 * 2**20)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, data_dir))
    return docs
