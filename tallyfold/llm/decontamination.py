"""Detect benchmark contamination in documents with a MinHash containment search partitioned by set size.

Containment is the fraction of an item's shingles that occur in a document, so unlike Jaccard similarity it does
not decrease with document length. Items and documents are partitioned by size in powers of two, and each
partition is tuned separately, as in Zhu et al., "LSH Ensemble", 2016:

- An item's signature is its k smallest shingle hashes. k is derived from its partition's upper size bound, and
  exceeds the number of shingles that can be missing from a contaminated document.
- A document's signature is all its hashes up to a cutoff: the largest signature value among the item partitions
  whose items are small enough to match a document in its size partition.

Every contaminated pair is therefore guaranteed enough signature collisions, so there are no false negatives.
Candidates are verified against the actual shingles. Everything runs as DataFrame operations.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.corpus import (
    select_document_texts,
    validate_shingle_params,
    text_or_empty,
)
from tallyfold.operators.joins import broadcast_if_small, lookup
from tallyfold.session import materialize_as_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Signature values beyond the number allowed to be missing, so one common phrase is not enough to produce a candidate.
_EXTRA_SIGNATURE_VALUES = 2
_SIZE_PARTITIONS = 32
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def find_contaminated_pairs(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return every (`doc_id`, `item_id`) pair whose exact `containment` is at least `threshold`.

    Words are lowercased runs of letters and digits, so matching ignores case, spacing and punctuation.
    A text with fewer than `shingle_words` words forms a single shingle, so it only matches the same few words.
    Null texts and texts without words match nothing, long texts are not truncated, and the threshold is inclusive.
    Duplicate rows count once, and `text_hash` distinguishes different texts with the same id. Documents with a null
    id are dropped, while items with a null id still match. Empty input returns no rows; other columns are ignored.
    """
    min_containment = validate_shingle_params(shingle_words, threshold)
    items = materialize_as_table(
        _build_item_signatures(benchmark, shingle_words, min_containment)
    )
    texts = select_document_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    cutoffs = dict(
        items.groupBy("partition").agg(F.max(F.array_max("signature"))).collect()
    )
    signatures = items.select(
        "item", "least_collisions", F.explode("signature").alias("value")
    )
    candidates = materialize_as_table(
        _build_document_signatures(texts, shingle_words, cutoffs, min_containment)
        .join(broadcast_if_small(signatures), "value")
        .groupBy(*_DOCUMENT_KEY, "item", "least_collisions")
        .agg(F.count_distinct("value").alias("collisions"))
        .filter("collisions >= least_collisions")
        .groupBy(_DOCUMENT_KEY)
        .agg(F.collect_list("item").alias("items"))
    )
    candidate_docs = texts.join(broadcast_if_small(candidates), _DOCUMENT_KEY).select(
        *_DOCUMENT_KEY, "items", _tokenize_words()
    )
    return (
        candidate_docs.withColumn("held", _shingles(shingle_words))
        .withColumn("item", F.explode("items"))
        .join(
            broadcast_if_small(
                items.select("item", "item_id", "least_shared", "shingles")
            ),
            "item",
        )
        .groupBy(
            *_DOCUMENT_KEY,
            "item",
            "item_id",
            "least_shared",
            F.size("shingles").alias("size"),
        )
        .agg(F.max(F.size(F.array_intersect("held", "shingles"))).alias("shared"))
        .filter("shared >= least_shared")
        .selectExpr(*_DOCUMENT_KEY, "item_id", "shared / size AS containment")
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each document's `doc_id`, `contaminated` flag, match count (`n_items`) and maximum `containment`.

    `n_items` and `containment` are 0 for clean documents. Duplicate rows each get a result row.
    See `find_contaminated_pairs` for the matching rules.
    """
    matches = find_contaminated_pairs(docs, benchmark, shingle_words, threshold)
    match_stats = matches.groupBy(_DOCUMENT_KEY).agg(
        F.count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    doc_keys = select_document_texts(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash")
    )
    flagged = lookup(doc_keys, match_stats, _DOCUMENT_KEY).fillna(
        0, ["n_items", "containment"]
    )
    return flagged.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "containment"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop documents matched by `find_contaminated_pairs` and rows with a null id, preserving all columns."""
    contaminated_keys = find_contaminated_pairs(
        docs, benchmark, shingle_words, threshold
    ).select(_DOCUMENT_KEY)
    contaminated_keys = broadcast_if_small(materialize_as_table(contaminated_keys))
    join_condition = (docs["doc_id"] == contaminated_keys["doc_id"]) & (
        F.xxhash64(docs["text"]) == contaminated_keys["text_hash"]
    )
    return docs.filter(F.isnotnull("doc_id")).join(
        contaminated_keys, join_condition, "anti"
    )


def _tokenize_words() -> Column:
    return F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+"), "").alias(
        "words"
    )


def _shingle_starts(shingle_words: int) -> Column:
    return F.expr(
        f"CASE WHEN size(words) > 0 THEN sequence(0, greatest(size(words) - {shingle_words}, 0)) END"
    )


def _shingle_at(start: Column, shingle_words: int) -> Column:
    return F.concat_ws(
        " ", *(F.get("words", start + offset) for offset in range(shingle_words))
    )


def _shingles(shingle_words: int) -> Column:
    return F.transform(
        _shingle_starts(shingle_words), lambda start: _shingle_at(start, shingle_words)
    )


def _size_partition(size: Column) -> Column:
    """Return the smallest p such that `size` is at most 2 ** p."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def _build_item_signatures(
    benchmark: DataFrame, shingle_words: int, min_containment: Fraction
) -> DataFrame:
    def max_missing_sql(size_sql: str) -> str:
        return f"bigint({size_sql}) * {min_containment.denominator - min_containment.numerator} DIV {min_containment.denominator}"

    distinct_items = benchmark.select("item_id", text_or_empty()).distinct()
    items = (
        distinct_items.select(
            F.xxhash64("item_id", "text").alias("item"), "item_id", _tokenize_words()
        )
        .filter("size(words) > 0")
        .select(
            "item",
            "item_id",
            F.array_distinct(_shingles(shingle_words)).alias("shingles"),
        )
        .withColumn("partition", _size_partition(F.size("shingles")))
    )
    sorted_hashes_sql = (
        "sort_array(array_distinct(transform(shingles, shingle -> xxhash64(shingle))))"
    )
    signature_length_sql = f"int({max_missing_sql('shiftleft(1L, partition)')}) + {_EXTRA_SIGNATURE_VALUES}"
    return items.selectExpr(
        "*", f"slice({sorted_hashes_sql}, 1, {signature_length_sql}) AS signature"
    ).selectExpr(
        "*",
        f"size(shingles) - {max_missing_sql('size(shingles)')} AS least_shared",
        f"size(signature) - {max_missing_sql('size(shingles)')} AS least_collisions",
    )


def _build_document_signatures(
    texts: DataFrame,
    shingle_words: int,
    cutoffs: Mapping[int, int],
    min_containment: Fraction,
) -> DataFrame:
    def get_cutoff(doc_partition: int) -> Column:
        eligible_cutoffs = [
            cutoff
            for item_partition, cutoff in cutoffs.items()
            if min_containment * (2**item_partition // 2 + 1) <= 2**doc_partition
        ]
        return F.lit(max(eligible_cutoffs, default=None)).cast("bigint")

    cutoff_by_partition = F.array(*map(get_cutoff, range(_SIZE_PARTITIONS)))
    return (
        texts.select(*_DOCUMENT_KEY, _tokenize_words())
        .withColumn(
            "cutoff",
            cutoff_by_partition[_size_partition(F.size("words") - shingle_words + 1)],
        )
        .withColumn("start", F.explode(_shingle_starts(shingle_words)))
        .withColumn("value", F.xxhash64(_shingle_at(F.col("start"), shingle_words)))
        .filter("value <= cutoff")
        .select(*_DOCUMENT_KEY, "value")
    )
