"""Utilities for processing whole texts in size-bounded Arrow batches within Spark tasks."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

TextFunction = Callable[[pa.Array], Mapping[str, pa.Array | np.ndarray]]


def valid_utf8_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured, since each task buffers several batches."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(4 * SLICE_BYTES))


def with_text_columns(
    docs: DataFrame, make_transform: Callable[[], TextFunction], schema_ddl: str
) -> DataFrame:
    """Add the columns declared in `schema_ddl`, replacing existing columns of the same name.

    Each task calls `make_transform` once, then applies the returned function to each slice of its texts.
    """
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            for texts in iter_text_slices(batch):
                values = transform(texts)
                yield pa.StructArray.from_arrays(
                    [pa.array(values[f.name], f.type) for f in fields], fields=fields
                )

    # Wrap the UDF in a generator (inline) so a later filter on the new columns can't make Spark evaluate it twice.
    return docs.drop(*schema.names).select(
        "*", F.inline(F.array(compute_columns(valid_utf8_text())))
    )


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole texts whose start offsets are within `SLICE_BYTES` of each other."""
    starts = run_starts(byte_view(texts)[1][:-1] // SLICE_BYTES)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets delimiting each text."""
    large_binary = texts.cast(pa.large_binary())
    _validity, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per pair of consecutive offsets. The inverse of `byte_view`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any of the equal-length key arrays changes value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def valid_window_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the start positions where a window of `window_size` elements stays within its run."""
    mask = np.ones(offsets[-1], bool)
    for shift in range(1, window_size):
        mask[offsets[offsets >= shift] - shift] = False
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values to spread their entropy evenly across all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))
