"""Queries that run each operator with its production settings on the corpus tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.corpus import select_document_texts, read_corpus_table
from tallyfold.llm.decontamination import flag_contaminated
from tallyfold.llm.jaccard_join import jaccard_components
from tallyfold.llm.packing import pack_documents
from tallyfold.llm.pseudo_likelihood import score_documents, train_masked_model
from tallyfold.llm.quality import ACCEPTED_SCORE, fit_quality_model, quality_score
from tallyfold.llm.search import quantize_embeddings, top_k_search
from tallyfold.llm.seed_extend import remove_repeated_words
from tallyfold.llm.suffix_dedup import remove_earlier_bytes
from tallyfold.llm.token_files import read_token_files, write_token_files
from tallyfold.session import new_scratch_path


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. 20% of ids are held out of training for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    score = quality_score(
        spark, fit_quality_model(docs, labels.filter(~_is_held_out()))
    )
    scored = select_document_texts(docs).select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return the position of each document chunk."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), with_ids=False
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantized inner product for each vector whose id is divisible by 50."""
    vectors = quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word runs and return each document's word counts and a hash of its remaining text."""
    deduplicated = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents"), min_words=35
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the same corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_documents(docs, train_masked_model(docs))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document that contains at least 80% of a benchmark item's five-word shingles."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return removal counts and a hash of the remaining bytes."""
    deduplicated = remove_earlier_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking four-word shingle sets with Jaccard similarity >= 0.85."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
