"""Explicit schemas for the store's source tables. No job relies on schema inference."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from starload.functions.columns import first_matching_label
from starload.functions.money import PRICE

BIGINT = LongType()
DATE = DateType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


class LayoutError(ValueError):
    """Raised when the input is missing a column declared in the table's layout."""


@dataclass(frozen=True)
class Layout:
    """An ordered table schema with the key column first. `VarcharType(n)` limits a string to n code points."""

    name: str
    columns: Mapping[str, DataType]
    not_null: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def types(self) -> dict[str, DataType]:
        """The Spark storage type of each column, with `VarcharType` mapped to `StringType`."""
        return {
            name: TEXT if isinstance(dtype, VarcharType) else dtype
            for name, dtype in self.columns.items()
        }

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.types.items()]
        )

    @property
    def text_lengths(self) -> dict[str, int]:
        return {
            name: dtype.length
            for name, dtype in self.columns.items()
            if isinstance(dtype, VarcharType)
        }

    def extended(self, **columns: DataType) -> "Layout":
        """Return a copy of this layout with the given columns appended."""
        return Layout(self.name, {**self.columns, **columns}, self.not_null)

    def narrowed(self, *names: str) -> "Layout":
        """Return a layout with only the named columns, all nullable."""
        return Layout(self.name, {name: self.columns[name] for name in names})

    def overlong_column(self) -> Column:
        """Return an expression for the name of the first column that exceeds its declared length, or null."""
        return first_matching_label(
            {name: F.length(name) > limit for name, limit in self.text_lengths.items()}
        )

    def require_columns(self, column_names: Iterable[str]) -> None:
        """Raise `LayoutError` if any declared column is missing. Matching is case-insensitive, as in Spark."""
        available = {name.lower() for name in column_names}
        missing = [name for name in self.columns if name.lower() not in available]
        if missing:
            raise LayoutError(f"rows for table {self.name} lack the columns {missing}")

    def conform(
        self, df: DataFrame, defaults: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Select the declared columns by name and cast them to their declared types.

        Missing columns are filled from `defaults`. A missing column without a default raises
        `LayoutError` immediately; a null in a `not_null` column fails the job at execution time.
        """
        input_types = {field.name.lower(): field.dataType for field in df.schema}
        applied_defaults = {
            name: value
            for name, value in (defaults or {}).items()
            if name.lower() not in input_types
        }
        self.require_columns([*input_types, *applied_defaults])

        def conform_column(name: str, dtype: DataType) -> Column | str:
            if input_types.get(name.lower()) == dtype and name not in self.not_null:
                return name
            value = applied_defaults.get(name, F.col(name)).cast(dtype)
            if name in self.not_null:
                value = F.coalesce(
                    value, F.raise_error(f"{self.name}.{name} must not be null")
                )
            return value.alias(name)

        return df.select(
            *[conform_column(name, dtype) for name, dtype in self.types.items()]
        )


def infer_layout(name: str, df: DataFrame) -> Layout:
    """Build a layout from a DataFrame's existing schema."""
    return Layout(name, {field.name: field.dataType for field in df.schema})


# Source tables, with the VARCHAR lengths declared in the store's database.
GENRE = Layout("genre", {"genre_id": BIGINT, "genre_name": VarcharType(120)})
ARTIST = Layout("artist", {"artist_id": BIGINT, "artist_name": VarcharType(120)})
ALBUM = Layout(
    "album", {"album_id": BIGINT, "title": VarcharType(160), "artist_id": BIGINT}
)
TRACK = Layout(
    "track",
    {"track_id": BIGINT, "track_name": TEXT, "album_id": BIGINT, "genre_id": BIGINT},
)
CUSTOMER = Layout(
    "customer",
    {
        "customer_id": BIGINT,
        "first_name": VarcharType(40),
        "last_name": VarcharType(20),
        "company": VarcharType(80),
        "address": VarcharType(70),
        "city": VarcharType(40),
        "state": VarcharType(40),
        "country": VarcharType(40),
        "postal_code": VarcharType(10),
        "phone": VarcharType(24),
        "fax": VarcharType(24),
        "email": VarcharType(60),
        "support_rep_id": BIGINT,
    },
)
INVOICE = Layout(
    "invoice",
    {
        "invoice_id": BIGINT,
        "customer_id": BIGINT,
        "invoice_date": TIMESTAMP,
        "billing_address": VarcharType(70),
        "billing_city": VarcharType(40),
        "billing_state": VarcharType(40),
        "billing_country": VarcharType(40),
        "billing_postal_code": VarcharType(10),
        "total": PRICE,
    },
)
INVOICE_LINE = Layout(
    "invoice_line",
    {
        "invoice_line_id": BIGINT,
        "invoice_id": BIGINT,
        "track_id": BIGINT,
        "unit_price": PRICE,
        "quantity": BIGINT,
    },
)

# The six tables staged by a warehouse load. The track table is not staged.
STAGED_LAYOUTS = (GENRE, ARTIST, ALBUM, CUSTOMER, INVOICE, INVOICE_LINE)
