"""Table definitions for the store's star schema."""

from pyspark.sql.types import IntegerType

from starload.functions.money import AMOUNT, PRICE
from starload.operators.calendar import Calendar
from starload.operators.scd2 import ChangeDetection, Dimension
from starload.sources.layouts import (
    ARTIST,
    BIGINT,
    CUSTOMER,
    DATE,
    TEXT,
    TIMESTAMP,
    Layout,
)

CALENDAR = Calendar()

# Foreign key for facts whose dimension member is missing from all extracts. Real surrogate keys are positive.
UNKNOWN_MEMBER = 0

INT = IntegerType()

DATE_DIM = Layout(
    "date_dim",
    {
        "date_key": BIGINT,
        "full_date": DATE,
        "day_num": INT,
        "weekday_abbr": TEXT,
        "weekday_num": INT,
        "day_of_year_num": INT,
        "week_of_year": INT,
        "month_num": INT,
        "month_abbr": TEXT,
        "quarter_num": INT,
        "quarter_name": TEXT,
        "year_num": INT,
        "first_day_of_month": DATE,
        "last_day_of_month": DATE,
        "is_weekend": TEXT,
    },
    not_null=("date_key", "full_date"),
)

# Grain: one row per minute of the day (labelled HH:MM) or per second (labelled HH:MM:SS).
TIME_DIM = Layout(
    "time_dim",
    {"time_key": INT, "hour_num": BIGINT, "minute_num": BIGINT, "time_24_hr": TEXT},
    not_null=("time_key",),
)
TIME_DIMS = {"minute": TIME_DIM, "second": TIME_DIM.extended(second_num=BIGINT)}

# The support representative is stored but not tracked for SCD2 changes. Contact details are excluded.
CUSTOMER_DIM = Dimension(
    name="customer_dim",
    source=CUSTOMER,
    surrogate_key="customer_key",
    current_flag="is_active",
    attributes={
        "first_name": "first_name",
        "last_name": "last_name",
        "company_name": "company",
        "city": "city",
        "state": "state",
        "country": "country",
        "zip_code": "postal_code",
        "employee_id": "support_rep_id",
    },
    tracked=(
        "first_name",
        "last_name",
        "company_name",
        "city",
        "state",
        "country",
        "zip_code",
    ),
    detection=ChangeDetection.HASH,
)

ARTIST_DIM = Dimension(
    name="artist_dim",
    source=ARTIST,
    surrogate_key="artist_key",
    current_flag="is_current",
    attributes={"artist_name": "artist_name"},
    tracked=("artist_name",),
    detection=ChangeDetection.COMPARE,
)

# Grain: one row per invoice line. `total_sale_amt` repeats the invoice total on each line, so it must
# not be summed. `source_id` is the invoice id. Storing business keys makes reloads and restatements cheap.
SALES_FACT = Layout(
    "sales_fact",
    {
        "sales_key": BIGINT,
        "customer_key": BIGINT,
        "artist_key": BIGINT,
        "invoice_id": BIGINT,
        "date_dim_key": BIGINT,
        "total_sale_amt": PRICE,
        "source_id": BIGINT,
        "date_to_warehouse": TIMESTAMP,
        "invoice_line_id": BIGINT,
        "customer_id": BIGINT,
        "artist_id": BIGINT,
    },
)

# Grain: one row per invoice, so the total is additive. Also references the time dimension.
INVOICE_FACT = Layout(
    "invoice_fact",
    {
        "invoice_id": BIGINT,
        "customer_key": BIGINT,
        "date_dim_key": BIGINT,
        "time_dim_key": INT,
        "total_sale_amt": PRICE,
        "line_count": BIGINT,
        "line_sum": AMOUNT,
        "date_to_warehouse": TIMESTAMP,
        "customer_id": BIGINT,
    },
    not_null=("invoice_id",),
)

# The sales fact extended with track attributes and an additive line amount.
LINE_FACT = SALES_FACT.extended(
    track_id=BIGINT, album_id=BIGINT, genre_id=BIGINT, line_amt=AMOUNT
)
