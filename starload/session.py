"""Helpers for creating and tuning Spark sessions and running independent steps concurrently."""

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from math import ceil
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import nested_literal

Result = TypeVar("Result")

# These settings do not affect job results.
DEFAULT_SETTINGS = {
    # Split skewed join partitions. The factor is low because Spark compares compressed sizes and hot keys compress well.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Successive loads run the same plans, so cache the generated code to avoid recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# A JVM launched from Python is treated as an interactive shell and would otherwise write progress bars to the log.
_QUIET_CONSOLE_SETTINGS = {"spark.ui.showConsoleProgress": "false"}

# A task needs a few hundred MB to sort or group this many narrow rows, including the few pairs generated per row.
ROWS_PER_TASK = 250_000

# Spark sizes partitions by compressed bytes, but rows of a few ids are at least ten times larger in memory.
_NARROW_ROW_SIZE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 * 2**20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 * 2**20,
    "spark.sql.files.maxPartitionBytes": 32 * 2**20,
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Config precedence is `settings`, then `spark-submit`, then the defaults."""
    overrides = dict(settings or {})
    # The `spark-submit` config is only readable after the JVM has started.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list((_QUIET_CONSOLE_SETTINGS | overrides).items()))
    )
    submit_conf = SparkConf()
    defaults = {
        name: value
        for name, value in DEFAULT_SETTINGS.items()
        if not submit_conf.contains(name)
    }
    builder = SparkSession.builder.appName("starload").config(map=defaults | overrides)
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count needed for `row_count` rows, or None if Spark's default of one task per core is enough."""
    task_count = ceil(row_count / ROWS_PER_TASK)
    return (
        task_count
        if task_count
        > min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        else None
    )


def get_sized_session(spark: SparkSession, row_count: int) -> SparkSession:
    """Return a session with enough partitions to bound task size for `row_count` narrow rows. `spark` is not modified.

    Unlike a `repartition` before each step, this preserves map-side aggregation and Spark's skew join handling.
    """
    task_count = estimate_task_count(spark, row_count)
    if not task_count:
        return spark
    sized_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - sized_session.conf.getAll.items():
        # Application-level configs cannot be set at runtime, and already apply to the new session.
        with suppress(AnalysisException):
            sized_session.conf.set(name, value)
    sized_session.conf.set(
        "spark.sql.shuffle.partitions", max(task_count, get_shuffle_partitions(spark))
    )
    for name, max_bytes in _NARROW_ROW_SIZE_SETTINGS.items():
        sized_session.conf.set(
            name, min(max_bytes, _parse_byte_size(spark.conf.get(name)))
        )
    return sized_session


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike `createDataFrame`, evaluating it starts no Python workers."""
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )


def run_in_parallel(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, wait for all of them, and return their results or raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
