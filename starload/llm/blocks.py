"""Batched lookups of corpus-wide statistics for fine-grained document features, such as shingles.

Shuffling one row per feature would cost many times the size of the text. Instead, documents are
partitioned once into blocks of a few megabytes. Each block batches its requests into one message
per owner, the shard responsible for a range of keys. Responses preserve request order, so messages
need no document ids or positions. Blocks and requests depend only on the input rows, so task
retries are deterministic.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.batches import (
    byte_view,
    to_binary_array,
    lengths_to_offsets,
    run_starts,
)
from starload.operators.joins import broadcast_if_small, lookup
from starload.session import get_shuffle_partitions
from starload.sources.folders import materialize

BLOCK_BYTES = 4 << 20

_ROW_OVERHEAD = 16


@dataclass(frozen=True)
class Blocks:
    """Documents partitioned into `count` blocks, with the same number of owners.

    A block is an Arrow table of `doc_id`, `text` and `repeat`, a zero-based index among rows with the same id and text.
    """

    rows: DataFrame
    count: int

    def ask(
        self,
        build_requests: Callable[..., tuple[np.ndarray, np.ndarray]],
        dtype: np.dtype,
        handle_requests: Callable[[np.ndarray], np.ndarray],
        *previous_rounds: DataFrame,
    ) -> DataFrame:
        """Run one request/response round and return the responses, to be passed to `apply` or a later round.

        `build_requests(block, *previous_responses)` returns owners in ascending order and a record of type `dtype`
        for each. `handle_requests` receives all the records for one owner and returns one value per record.
        """

        def pack_requests(block: pa.Table, *responses: np.ndarray) -> pa.Table:
            owners, records = build_requests(block, *responses)
            starts = run_starts(owners)
            offsets = np.append(starts, len(owners))
            fields = {
                name: to_binary_array(records[name], offsets * dtype[name].itemsize)
                for name in dtype.names
            }
            block_ids = pa.repeat(block["block"][0], len(starts))
            return pa.table(
                {"block": block_ids, "owner": owners[starts].astype(np.int32), **fields}
            )

        def build_responses(messages: pa.Table) -> pa.Table:
            record_counts = (
                pc.binary_length(messages[dtype.names[0]]).to_numpy()
                // dtype[0].itemsize
            )
            records = np.empty(record_counts.sum(), dtype)
            for name in dtype.names:
                records[name] = np.frombuffer(
                    _payload_bytes(messages[name]), dtype[name]
                )
            values = handle_requests(records)
            responses = to_binary_array(
                values, lengths_to_offsets(record_counts) * values.itemsize
            )
            return messages.select(["block", "owner"]).append_column(
                "answers", responses
            )

        fields_ddl = ", ".join(f"{name} binary" for name in dtype.names)
        messages = self.apply(
            pack_requests, f"block int, owner int, {fields_ddl}", *previous_rounds
        )
        return messages.groupBy("owner").applyInArrow(
            build_responses, "block int, owner int, answers binary"
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *rounds: DataFrame
    ) -> DataFrame:
        """Call `func(block, *responses)` on each block, sorted by id with nulls last. Responses are raw bytes."""
        round_count = len(rounds)

        def apply_with_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
            by_round = [
                responses.filter(pc.field("round") == n).sort_by("owner")
                for n in range(round_count)
            ]
            return func(
                _sort_block(block),
                *[_payload_bytes(table["answers"]) for table in by_round],
            )

        blocks = self.rows.groupBy("block")
        if not rounds:
            return blocks.applyInArrow(lambda block: func(_sort_block(block)), schema)
        tagged = [
            responses.withColumn("round", F.lit(n))
            for n, responses in enumerate(rounds)
        ]
        return blocks.cogroup(
            reduce(DataFrame.union, tagged).groupBy("block")
        ).applyInArrow(apply_with_responses, schema)


def partition_into_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
    """Hash-partition whole documents into blocks of about `block_bytes`. Null texts become empty strings.

    Duplicate rows are distributed round-robin so that they can't skew a single block.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))
    rows = rows.withColumns(
        {"repeat": F.lit(0).cast("bigint"), "lot": F.xxhash64("doc_id", "text")}
    )
    size = F.sum(F.octet_length("text") + _ROW_OVERHEAD).alias("size")
    hash_stats = rows.groupBy("lot").agg(size, (F.count("*") > 1).alias("shared"))
    total_bytes, shared_hash_count = hash_stats.agg(
        F.zeroifnull(F.sum("size")), F.count_if("shared")
    ).first()
    if shared_hash_count:
        shared_hashes = broadcast_if_small(
            materialize(hash_stats.filter("shared").select("lot")), shared_hash_count
        )
        duplicates = _number_duplicates(
            lookup(rows, shared_hashes, "lot", "left_semi").drop("repeat")
        )
        rows = lookup(rows, shared_hashes, "lot", "left_anti").unionByName(duplicates)
    block_count = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        total_bytes // block_bytes + 1,
    )
    block_id = (F.pmod("lot", block_count) + F.col("repeat")) % block_count
    return Blocks(
        rows.select("doc_id", "text", "repeat", block_id.cast("int").alias("block")),
        block_count,
    )


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Number identical rows in a `repeat` column by counting them, then regenerating them in chunks of sqrt(count)."""
    row_counts = df.groupBy(*df.columns).count()
    last_index = F.col("count") - 1
    chunk_size = F.ceil(F.sqrt("count"))
    chunks = row_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_index, chunk_size))
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), "lot", "first"
    )
    indices = F.sequence("first", F.least(F.col("first") + chunk_size - 1, last_index))
    return repartitioned.select(*df.columns, F.explode(indices).alias("repeat"))


def hashes_to_slots(hashes: np.ndarray, owner_count: int) -> np.ndarray:
    """Map 64-bit hashes to slots: the owner in the upper 32 bits and a key within that owner in the lower 32."""
    return hashes % np.uint64(owner_count << 32)


def slots_to_owners(slots: np.ndarray) -> np.ndarray:
    """Return the owner that handles requests for each slot."""
    return slots >> np.uint64(32)


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _payload_bytes(messages: pa.ChunkedArray) -> np.ndarray:
    return byte_view(messages.combine_chunks())[0]
