"""Scratch storage and file helpers for the file system shared by all executors."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starload.functions.columns import ColumnOrName

_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starload-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, target_dir: str | None) -> str:
    """Return `target_dir` if given, otherwise a unique output path under the checkpoint folder."""
    return (
        target_dir.rstrip("/")
        if target_dir
        else f"{get_checkpoint_folder(spark)}/output-{uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch folder on shared storage and read it back, so it is computed only once.

    This truncates lineage in a way that survives executor loss and gives the planner accurate
    size statistics. The folder is created here and deleted when the enclosing `scratch_space`
    exits or, if there is none, when the application ends.
    """
    return _write_scratch(df, _scratch_folders.get([]))


def materialize_for_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialize a DataFrame using its own session's config, and read it back in `spark`."""
    return _write_scratch(df, _scratch_folders.get([]), spark)


def materialize_step(
    spark: SparkSession, step: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize the result of `step(*args)` and delete the step's intermediate scratch folders."""
    outer_folders = _scratch_folders.get([])
    with scratch_space(spark):
        return _write_scratch(step(*args), outer_folders)


def _write_scratch(
    df: DataFrame, tracked_folders: list[str], read_session: SparkSession | None = None
) -> DataFrame:
    spark = read_session or df.sparkSession
    folder = f"{get_checkpoint_folder(spark)}/scratch-{uuid4().hex}"
    tracked_folders.append(folder)
    df.write.parquet(folder)
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_sorted(
    df: DataFrame, *order_by: str, parts: int | None = None
) -> DataFrame:
    """Range-partition, sort and materialize a DataFrame for efficient map-side aggregation on the first sort column.

    A hot key in the first column is split across partitions by the next column. If `parts` is omitted, Spark
    picks the partition count from the data size, which is too low when each row is expensive to process.
    """
    return materialize(
        repartition_by_range(df, *order_by, parts=parts).sortWithinPartitions(*order_by)
    )


def repartition_by_range(
    df: DataFrame, *order_by: ColumnOrName, parts: int | None = None
) -> DataFrame:
    """Range-partition a DataFrame into `parts` evenly sized partitions, or let Spark choose the count if omitted."""
    return (
        df.repartitionByRange(parts, *order_by)
        if parts
        else df.repartitionByRange(*order_by)
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that repeated loads don't fill up shared storage."""
    tracked_folders: list[str] = []
    token = _scratch_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in tracked_folders:
            fs, path = _get_filesystem_and_path(spark, folder)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(path))


def ensure_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.mkdirs(path):
        raise OSError(f"cannot create {folder}")


def make_marker(spark: SparkSession, file: str) -> None:
    """Create an empty marker file. This is atomic on both file systems and object stores."""
    fs, path = _get_filesystem_and_path(spark, file)
    fs.create(path, False).close()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Create a small text file via a temporary file and a rename, so readers never see a partial write."""
    fs, path = _get_filesystem_and_path(spark, file)
    _fs, temp_path = _get_filesystem_and_path(
        spark, f"{file.rpartition('/')[0]}/_draft-{uuid4().hex}"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise OSError(f"cannot create {file}")


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small text file into a string."""
    fs, path = _get_filesystem_and_path(spark, file)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
