"""Block-based shuffle for grouping billions of small keyed records, such as one per corpus word.

As Spark rows, the records would be several times the size of the corpus. Instead, each task sorts a
batch by destination and writes one compressed Arrow block per destination. Spark shuffles and sorts
the blocks, and each bucket is then processed as a whole. The bucket count is derived from the
corpus size, so task memory does not depend on configuration. A batch is split into at most
``FAN_OUT`` blocks, since smaller blocks would be mostly header overhead. With more buckets than
that, blocks are routed to bucket ranges and repartitioned in intermediate stages.

Hot keys are salted to prevent skew. If a key occurs more than ``HOT_KEY_THRESHOLD`` times in a
batch, each stage forwards only its earliest records to the key's own bucket. All of its records
also go to a bucket salted per batch, which co-locates the later records with the earliest ones.
Every record is therefore grouped with an earlier record of the same key if one exists, and a group
exceeds ``HOT_KEY_THRESHOLD`` either in every bucket where it appears or in none.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor, lit, octet_length, pmod

from tillhouse.llm.corpus import ROW_KEY, arrow_schema, chunks, flatten, release_memory
from tillhouse.llm.words import HashSet, lookup_sorted, mix64, run_starts
from tillhouse.session import get_shuffle_partitions

HOT_KEY_THRESHOLD = 32
# Approximate amount of source text whose records go to one bucket.
BUCKET_BYTES = 10 << 20
# Maximum blocks per batch in the first stage and in relay stages, where the index must fit a byte.
FAN_OUT, RELAY_FAN_OUT = 512, 256

_BUCKETS_PER_PARTITION = 2
_BATCH_BYTES = 16 << 20
_BLOCK_DDL = "bucket int, block binary"
_BLOCK_SCHEMA = pa.schema({"bucket": pa.int32(), "block": pa.binary()})
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class KeyedRecords(NamedTuple):
    """Records sorted by their ``doc_id`` column, with a 64-bit shuffle key for each.

    Within a bucket, keys can only be distinguished by the records' optional ``key`` column.
    """

    keys: np.ndarray
    records: dict


def bucket_count(texts: DataFrame) -> int:
    """Return the bucket count for the texts, with at least two per partition up to ``FAN_OUT``."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(texts.sparkSession)
    return max(math.ceil(total_bytes / BUCKET_BYTES), min(min_buckets, FAN_OUT))


def shuffle_and_apply(
    rows: DataFrame,
    buckets: int,
    map_fn: Callable[[pa.RecordBatch], KeyedRecords],
    reduce_fn: Callable[[pa.Table], dict],
    ddl: str,
) -> DataFrame:
    """Map corpus chunks to records, shuffle them into ``buckets`` and run ``reduce_fn`` on each.

    A record may appear in several buckets. Rows with a null id are not passed to ``map_fn``.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    schema = arrow_schema(ddl)
    spans = _fanout_spans(buckets)

    def map_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapped = (
            map_fn(c.filter(c["doc_id"].is_valid())) for b in batches for c in chunks(b)
        )
        tables = (
            pa.table({**records, "hash": keys}) for keys, records in mapped if len(keys)
        )
        for records in _batch_tables(tables):
            keys = records["hash"].to_numpy()
            if len(spans) > 2 and "key" not in records.column_names:
                records = records.append_column("key", records["hash"])
            yield _pack_blocks(
                keys,
                _place(keys, spans[0]),
                records.drop_columns("hash"),
                0,
                *spans[:2],
            )

    def reduce_bucket(blocks: pa.Table) -> pa.Table:
        result = reduce_fn(pa.concat_tables(map(_unpack_block, blocks["block"])))
        release_memory()
        return pa.table(result, schema)

    # Sorting also keeps the batches, and therefore the salts, deterministic across task retries.
    blocks = rows.sortWithinPartitions(*ROW_KEY).mapInArrow(map_to_blocks, _BLOCK_DDL)
    for span, step in pairwise(spans[1:]):
        tasks_per_range = math.ceil(num_partitions * span / spans[0])
        partition_id = floor(col("bucket") / span) * tasks_per_range + pmod(
            F.hash("block"), lit(tasks_per_range)
        )
        blocks = blocks.repartitionById(num_partitions, partition_id.cast("int"))
        blocks = blocks.sortWithinPartitions("bucket", "block")
        blocks = blocks.mapInArrow(partial(_repartition_blocks, span, step), _BLOCK_DDL)
    return (
        blocks.repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, ddl)
    )


def _fanout_spans(buckets: int) -> list[int]:
    """Return the rounded-up bucket total, then the buckets per block at each stage, down to one."""
    spans = [1]
    while buckets > FAN_OUT * spans[0]:
        spans.insert(0, RELAY_FAN_OUT * spans[0])
    return [math.ceil(buckets / spans[0]) * spans[0], *spans]


def _place(hashes: np.ndarray, span: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(span) >> np.uint64(32)).astype(
        np.uint32
    )


def _batch_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _repartition_blocks(
    span: int, step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge sorted blocks covering ``span`` buckets and split them into blocks covering ``step``."""
    blocks = (
        pair for b in batches for pair in zip(b["bucket"].to_pylist(), b["block"])
    )
    for first, range_blocks in groupby(blocks, itemgetter(0)):
        for records in _batch_tables(_unpack_block(block) for _, block in range_blocks):
            records = records.take(
                np.argsort(records["doc_id"].to_numpy(), kind="stable")
            )
            offsets = records["place"].to_numpy()
            keys = mix64(records["key"].to_numpy().astype(np.uint64)) + offsets
            yield _pack_blocks(
                keys, offsets, records.drop_columns("place"), first, span, step
            )


def _pack_blocks(
    keys: np.ndarray,
    offsets: np.ndarray,
    records: pa.Table,
    first: int,
    span: int,
    step: int,
) -> pa.RecordBatch:
    """Serialize records into one compressed block per ``step`` buckets.

    ``offsets`` gives each record's bucket within the ``span`` buckets starting at ``first``.
    """
    indices, routing_keys = _salt_hot_keys(keys, records["doc_id"].to_numpy())
    offsets = np.where(
        routing_keys == keys[indices], offsets[indices], _place(routing_keys, span)
    )
    block_ids = (offsets // step).astype(np.min_scalar_type(span // step))
    order = np.argsort(block_ids, kind="stable")
    block_ids = block_ids[order]
    records = records.combine_chunks().take(indices[order])
    block_starts = run_starts(block_ids)
    if step > 1:
        next_offsets = (offsets[order] % step).astype(np.min_scalar_type(step - 1))
        records = records.append_column("place", pa.array(next_offsets))

    # Delta-encode the ids: they are sorted within a block, so the deltas compress very well.
    ids = records["doc_id"].to_numpy()
    deltas = np.diff(ids, prepend=0)
    deltas[block_starts] = ids[block_starts]
    records = records.drop_columns("doc_id").append_column("doc_id", pa.array(deltas))
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    blocks = []
    for start, count in zip(
        block_starts.tolist(), np.diff(block_starts, append=len(block_ids)).tolist()
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write_table(records.slice(start, count))
        blocks.append(sink.getvalue().to_pybytes())
    buckets = first + block_ids[block_starts].astype(np.int32) * step
    return pa.record_batch({"bucket": buckets, "block": blocks}, _BLOCK_SCHEMA)


def _unpack_block(block: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    records = pa.ipc.open_stream(block.as_buffer(), options=options).read_all()
    ids = np.cumsum(records["doc_id"].to_numpy())
    return records.drop_columns("doc_id").append_column("doc_id", pa.array(ids))


def _salt_hot_keys(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the records to shuffle, some duplicated, and each one's routing key."""
    sorted_keys = np.sort(keys)
    hot_keys = np.unique(
        sorted_keys[HOT_KEY_THRESHOLD:][
            sorted_keys[HOT_KEY_THRESHOLD:] == sorted_keys[:-HOT_KEY_THRESHOLD]
        ]
    )
    hot_indices, group_ids = HashSet(hot_keys).find(keys)
    order = np.argsort(group_ids, kind="stable")
    hot_indices = hot_indices[order]
    group_ids = group_ids[order]
    group_start = np.searchsorted(group_ids, group_ids)
    is_overflow = (np.arange(len(group_ids)) - group_start > HOT_KEY_THRESHOLD) & (
        ids[hot_indices] != ids[hot_indices[group_start]]
    )
    send_unsalted = np.ones(len(keys), bool)
    send_unsalted[hot_indices[is_overflow]] = False
    salted_keys = mix64(
        keys[hot_indices] + mix64(ids[:1].view(np.uint64) + np.uint64(1))
    )
    indices = np.concatenate([np.flatnonzero(send_unsalted), hot_indices])
    return indices, np.concatenate([keys[send_unsalted], salted_keys])


def shared_keys(
    rows: DataFrame,
    buckets: int,
    map_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return each ``row_id``'s ``shared`` keys: those matching an anchor record with a later one.

    ``map_fn`` returns each record's row index in the chunk, its key, and whether it is an anchor.
    Only 32 bits of each key are shuffled, so collisions add a few false positives. Hot keys are
    always included. Use ``find_shared`` to read the result.
    """

    def build_records(chunk: pa.RecordBatch) -> KeyedRecords:
        row_idx, keys, is_anchor = map_fn(chunk)
        ids = chunk["doc_id"].to_numpy()[row_idx]
        return KeyedRecords(
            keys, {"doc_id": ids, "key": keys.astype(np.uint32), "is_anchor": is_anchor}
        )

    def match_keys(bucket: pa.Table) -> dict:
        keys = bucket["key"].to_numpy().astype(np.uint64)
        packed = np.sort(keys << np.uint64(32) | np.arange(len(keys), dtype=np.uint64))
        same_key = packed[1:] >> np.uint64(32) == packed[:-1] >> np.uint64(32)
        duplicate_idx = (
            packed[np.r_[same_key, False] | np.r_[False, same_key]] & _LOW_32_MASK
        ).view(np.int64)
        keys = keys[duplicate_idx]
        ids = bucket["doc_id"].to_numpy()[duplicate_idx]
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        is_anchor = bucket["is_anchor"].to_numpy()[duplicate_idx[order]]

        group_start = np.searchsorted(keys, keys)
        group_end = np.searchsorted(keys, keys, "right")
        anchors_before = np.cumsum(is_anchor) - is_anchor
        is_hot = group_end - group_start > HOT_KEY_THRESHOLD
        has_earlier_anchor = anchors_before > anchors_before[group_start]
        is_matched_anchor = is_anchor & (np.arange(len(keys)) < group_end - 1)
        is_shared = is_hot | has_earlier_anchor | is_matched_anchor
        ids = ids[is_shared]
        tagged_keys = (keys.view(np.int64) << 1 | is_hot)[is_shared]
        distinct_idx = run_starts(tagged_keys, ids)
        return {"row_id": ids[distinct_idx], "key": tagged_keys[distinct_idx]}

    matches = shuffle_and_apply(
        rows, buckets, build_records, match_keys, "row_id long, key long"
    )
    return matches.groupBy("row_id").agg(collect_set("key").alias("shared"))


def find_shared(
    chunk: pa.RecordBatch, row_idx: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (regular, hot) masks of the records whose key is in their row's ``shared`` column."""
    shared_row_idx, tagged_keys = flatten(chunk["shared"])
    shared_row_keys = shared_row_idx << 32 | tagged_keys >> 1
    lookup_keys = row_idx << 32 | (keys & _LOW_32_MASK).view(np.int64)
    regular_keys, hot_keys = (
        np.sort(shared_row_keys[tagged_keys & 1 == is_hot]) for is_hot in (0, 1)
    )
    return (
        lookup_sorted(lookup_keys, regular_keys)[0],
        lookup_sorted(lookup_keys, hot_keys)[0],
    )
