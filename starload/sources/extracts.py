"""Readers for the periodic extracts of the store's source tables.

Copy jobs are retried, so any row with an `extract_date` may have duplicates. Methods that
deduplicate project the required columns first and then aggregate, so duplicates within a scan
task are removed map-side, before the shuffle.
"""

from collections.abc import Callable
from datetime import date
from functools import reduce, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName
from starload.session import get_sized_session
from starload.sources import layouts
from starload.sources.folders import materialize_for_session
from starload.sources.layouts import BIGINT, DATE, TEXT, Layout

TABLES = {
    "genres": layouts.GENRE,
    "artist_extracts": layouts.ARTIST.extended(extract_date=DATE),
    "albums": layouts.ALBUM,
    "tracks": layouts.TRACK,
    "customer_extracts": layouts.CUSTOMER.extended(extract_date=DATE),
    "invoices": layouts.INVOICE.extended(extract_date=DATE),
    "invoice_lines": layouts.INVOICE_LINE.extended(extract_date=DATE),
    "landed_records": Layout(
        "landed_record",
        {
            "record_id": BIGINT,
            "file_name": TEXT,
            "source_table": TEXT,
            "record_text": TEXT,
        },
    ),
}

# Maximum input bytes per micro-batch. Remaining files are deferred to the next batch.
STREAM_BATCH_BYTES = 256 * 2**30


class Extracts:
    """Reader for a folder containing a Parquet file or folder `<table>.parquet` for each table in `TABLES`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table, including duplicates."""
        return self.spark.read.schema(TABLES[table].schema).parquet(self.path(table))

    def sized_by(self, table: str) -> "Extracts":
        """Return a reader for the same folder whose session parallelism is scaled to the row count of `table`."""
        return Extracts(
            get_sized_session(self.spark, self.read(table).count()), self.folder
        )

    def stream(self, table: str, batch_bytes: int = STREAM_BATCH_BYTES) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(TABLES[table].schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The file source only accepts a single file through a glob pattern, so wrap the name in braces.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    def load_dates(self, *tables: str, after: date | None = None) -> list[date]:
        """Return the tables' distinct extract dates in ascending order, optionally only those later than `after`."""
        extract_dates = reduce(
            DataFrame.union,
            [self.read(table).select("extract_date") for table in tables],
        )
        return load_dates(
            extract_dates
            if after is None
            else extract_dates.filter(F.col("extract_date") > after)
        )

    def invoices(
        self, *columns: ColumnOrName, where: Column | None = None
    ) -> DataFrame:
        """Return deduplicated invoices with `invoice_id` and the given columns, optionally filtered by `where`."""
        df = self.read("invoices")
        df = (df if where is None else df.filter(where)).select("invoice_id", *columns)
        # Deduplicating by id alone pre-partitions the rows for a join on it, but string columns would force a sort.
        has_string_cols = any(field.dataType == TEXT for field in df.schema)
        return df.distinct() if has_string_cols else df.dropDuplicates(["invoice_id"])

    def lines(self, *columns: ColumnOrName) -> DataFrame:
        """Return deduplicated invoice lines with `invoice_line_id` and the given columns."""
        return self.read("invoice_lines").select("invoice_line_id", *columns).distinct()

    def customers(self, *columns: str) -> DataFrame:
        """Return `customer_id` and the given columns from each customer's latest record across all extracts."""
        return get_latest_records(
            self.read("customer_extracts"), "customer_id", *columns
        )

    def artists(self, *columns: str) -> DataFrame:
        """Return `artist_id` and the given columns from each artist's latest record across all extracts."""
        return get_latest_records(self.read("artist_extracts"), "artist_id", *columns)


def sized_by_lines(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Scale a job's parallelism to the invoice line count. The result is returned in the caller's session."""

    @wraps(job)
    def wrapper(
        spark: SparkSession, source_dir: str, *args: object, **kwargs: object
    ) -> DataFrame:
        sized_session = Extracts(spark, source_dir).sized_by("invoice_lines").spark
        result = job(sized_session, source_dir, *args, **kwargs)
        return (
            result if sized_session is spark else materialize_for_session(spark, result)
        )

    return wrapper


def get_latest_records(extracts: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per key, with the given columns from that key's latest extract."""
    if not columns:
        return extracts.select(key).distinct()
    latest = F.max_by(F.struct(*columns), "extract_date").alias("latest")
    return extracts.groupBy(key).agg(latest).select(key, "latest.*")


def load_dates(extracts: DataFrame) -> list[date]:
    """Return the distinct extract dates in ascending order. Only one value per load is collected to the driver."""
    return sorted(
        extract_date
        for (extract_date,) in extracts.select("extract_date").distinct().collect()
    )


def get_latest_extract_date(extracts: DataFrame) -> date | None:
    """Return the latest extract date, or None if there are no rows."""
    return extracts.agg(F.max("extract_date")).first()[0]


def filter_by_extract_date(extracts: DataFrame, extract_date: date | None) -> DataFrame:
    """Return the rows with the given extract date."""
    return extracts.filter(F.col("extract_date") == F.lit(extract_date))


def filter_by_extract_date_range(
    extracts: DataFrame, after: date | None, through: date
) -> DataFrame:
    """Return the rows extracted between `after` (exclusive, unbounded if None) and `through` (inclusive)."""
    filtered = extracts.filter(F.col("extract_date") <= through)
    return filtered if after is None else filtered.filter(F.col("extract_date") > after)


def get_latest_extract(extracts: DataFrame) -> DataFrame:
    """Return the rows with the latest extract date."""
    return filter_by_extract_date(extracts, get_latest_extract_date(extracts))
