"""Python functions that run on executors. The module is pickled by value, so executors need not install it."""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OUTPUT_BATCH_ROWS = 10_000
_HASHES_PER_PACK = 2**21
_BUCKET_BITS = 10


def pack_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack bounded chunks of hashes into one binary row per bucket, with at most two copies of a hash per chunk."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch.column(0).to_numpy())
        count += batch.num_rows
        if count >= _HASHES_PER_PACK:
            yield _pack_hashes_by_bucket(buffer)
            buffer, count = [], 0
    if count:
        yield _pack_hashes_by_bucket(buffer)


def _pack_hashes_by_bucket(hash_arrays: list[np.ndarray]) -> pa.RecordBatch:
    hashes = np.sort(np.concatenate(hash_arrays).view(np.uint64))
    hashes = np.append(hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]])
    buckets = (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32)
    offsets = np.flatnonzero(np.diff(buckets, prepend=-1))
    packed = [
        bucket_hashes.tobytes() for bucket_hashes in np.split(hashes, offsets[1:])
    ]
    return pa.record_batch(
        {"bucket": buckets[offsets], "hashes": pa.array(packed, pa.binary())}
    )


def repeated_hashes(bucket: pa.Table) -> pa.Table:
    """Return the hashes that occur more than once across the packed rows of one bucket."""
    hashes = np.sort(np.frombuffer(b"".join(bucket["hashes"].to_pylist()), np.int64))
    return pa.table({"_hash": np.unique(hashes[1:][hashes[1:] == hashes[:-1]])})


def label_by_lowest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the minimum node id of its connected component within each batch of edges."""
    for batch in batches:
        nodes, indices = np.unique(
            np.concatenate([column.to_numpy() for column in batch.columns]),
            return_inverse=True,
        )
        left, right = indices.reshape(2, batch.num_rows)
        parent = np.arange(len(nodes))
        while (parent[left] != parent[right]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[left], parent[right]),
                np.minimum(parent[left], parent[right]),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        yield pa.record_batch({"node": nodes, "label": nodes[parent]})


def fold_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run `apply_merges_in_order` on each group of a partition that is sorted by its first column."""
    id_fields = [(name, pa.int64()) for name in ("request_id", "from_id", "to_id")]
    row_type = pa.struct([*id_fields, ("precedence", pa.list_(pa.int64()))])
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    pairs = []
    for _, group in groupby(rows, itemgetter(0)):
        pairs.extend(apply_merges_in_order(row[1:] for row in group))
        if len(pairs) >= _OUTPUT_BATCH_ROWS:
            yield pa.RecordBatch.from_struct_array(pa.array(pairs, row_type))
            pairs = []
    yield pa.RecordBatch.from_struct_array(pa.array(pairs, row_type))


def apply_merges_in_order(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Apply one group's merge calls sequentially, yielding (request_id, source, survivor, precedence) per success.

    All unique key rows, (None, holder, None, *key), must precede the call rows, (request_id, source, target, ...).
    """
    unique_keys = defaultdict(set)
    children = defaultdict(list)
    merged_ids = set()
    for request_id, source, target, *key in rows:
        if request_id is None:
            unique_keys[source].add(tuple(key))
        elif (
            source not in merged_ids
            and target not in merged_ids
            and unique_keys[source].isdisjoint(unique_keys[target])
        ):
            smaller_set, unique_keys[target] = sorted(
                (unique_keys.pop(source), unique_keys[target]), key=len
            )
            unique_keys[target] |= smaller_set
            children[target].append((request_id, source))
            merged_ids.add(source)
    for survivor in children.keys() - merged_ids:
        for direct_merge in children[survivor]:
            stack, position = [direct_merge], 0
            while stack:
                request_id, source = stack.pop()
                yield request_id, source, survivor, [direct_merge[0], position]
                stack.extend(reversed(children.get(source, ())))
                position += 1
