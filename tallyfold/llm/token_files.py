"""Read and write a corpus as a single stream of Simple-8b encoded token ids, sorted by ascending `doc_id`.

A token directory contains two Parquet tables, so Spark's output committer handles task failures on any storage:

- `chunks`: one row per batch of whole documents, with `coded` (see `simple8b.Coded.to_bytes`), the documents'
  ids and lengths, the chunk's partition (`part`), and its token offset within that partition.
- `parts`: the token offset of each partition. It is written last, so its presence marks the output as complete.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.llm.arrays import to_binary_column, lengths_to_offsets
from tallyfold.llm.corpus import select_document_texts
from tallyfold.llm.simple8b import Coded, decode, encode
from tallyfold.llm.tokens import END_ID, broadcast_tokenizer, tokenize_batches
from tallyfold.operators.joins import broadcast_if_small

_CHUNK_SCHEMA = "part int, chunk_start bigint, n_ids bigint, doc_ids array<bigint>, doc_tokens array<bigint>, coded binary"
# Encoded ids do not compress further, and small row groups keep read batches small.
_CHUNK_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = END_ID
) -> None:
    """Tokenize each document, append `end_id` and write the stream to `path`, which must not already contain one.

    A null or empty text produces only `end_id`, and very long texts are never split across chunks. Rows that share
    an id are all written, ordered by text; rows with a null id are dropped. Empty input produces a directory that
    reads back as empty. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        chunk_start = 0
        for doc_ids, token_ids, offsets in tokenize_batches(batches, tokenizer, end_id):
            yield pa.record_batch(
                {
                    "part": partition_id,
                    "chunk_start": [chunk_start],
                    "n_ids": [len(token_ids)],
                    "doc_ids": [doc_ids],
                    "doc_tokens": [np.diff(offsets)],
                    "coded": [encode(token_ids).to_bytes()],
                }
            )
            chunk_start += len(token_ids)

    sorted_docs = (
        select_document_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    sorted_docs.mapInArrow(encode_partition, _CHUNK_SCHEMA).write.options(
        **_CHUNK_OPTIONS
    ).parquet(f"{path}/chunks")
    partition_sizes = (
        _read_chunks(spark, path).groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    )
    # This unpartitioned window is cheap: its input has only one row per shuffle partition.
    part_start = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    partition_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: `doc_id`, its `start` offset in the stream, `n_tokens` and decoded `ids`."""
    partition_offsets = broadcast_if_small(spark.read.parquet(f"{path}/parts"))
    chunks = _read_chunks(spark, path).join(partition_offsets, "part")
    chunks_with_start = chunks.selectExpr(
        "part_start + chunk_start AS start", "doc_ids", "doc_tokens", "coded"
    )
    return chunks_with_start.mapInArrow(
        _decode_chunks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_CHUNK_SCHEMA).parquet(f"{path}/chunks")


def _decode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, token_counts, encoded in zip(*batch.columns):
            offsets = lengths_to_offsets(token_counts.values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": token_counts.values,
                    "ids": to_binary_column(
                        decode(Coded.from_bytes(encoded.as_py())), offsets
                    ),
                }
            )
