"""A small store dataset covering the edge cases that its schemas allow.

All names, contact details and malformed records are synthetic. IDs include negative values and
values near the 64-bit limits, each foreign key has a hot value covering a third of its table,
tables are extracted on different dates, and every nullable column contains some nulls.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from starload.sources.extracts import TABLES
from starload.sources.layouts import CUSTOMER

LOAD_DATES = [date(2023, 1, 31), date(2023, 3, 1), date(2023, 3, 31), date(2024, 8, 1)]
EXTREME_IDS = [-(2**63), -7, 0, 2**31, 2**53 + 1, 2**63 - 1]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a|b",
    "b",
    "NULL",
    "\\N",
    'say "hi", \\',
    "x\r\ny\n",
    "é",
    "é",
    "😀😀",
]
NAMES = [
    "Ann",
    "ann",
    "Anne",
    "Änn",
    "An",
    "A😀n",
    "A😁n",
    "Ann ",
    "x" * 3000,
    "x" * 2999 + "y",
    "",
    None,
]
TOTALS = [
    None,
    "0",
    "0.01",
    "-0.05",
    "1.98",
    "10",
    "-33.33",
    "99999999.99",
    "-99999999.99",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1, 1, 1),
    datetime(1582, 10, 10, 12),
    datetime(1999, 12, 31, 23, 59, 59, 999999),
    datetime(2100, 1, 1),
    datetime(9999, 12, 31, 23, 59, 59),
]
# Timestamps near a DST gap and overlap, a year boundary, a leap day, and the load and cutoff dates.
PEAK_TIMESTAMPS = [
    datetime(2022, 12, 31, 23),
    datetime(2023, 2, 28, 23),
    datetime(2023, 3, 12, 1, 30),
    datetime(2023, 11, 5, 0, 30),
    datetime(2024, 2, 29, 23),
    datetime(2024, 6, 30, 23),
    datetime(2024, 12, 31, 23),
]
MALFORMED_FIELDS = [
    '"',
    'a"b',
    '"a"b',
    "a\n",
    "1,2",
    " 1",
    "1.234",
    "+1",
    "١",
    "2023-02-30 00:00:00",
    '""',
    "1" * 19,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    customer_ids = [*EXTREME_IDS, *range(1, 40)]
    artist_ids = [*EXTREME_IDS, *range(1, 100)]
    album_ids = [*EXTREME_IDS, *range(1, 200)]
    invoice_ids = [*EXTREME_IDS, *range(1, 300)]

    def sample_foreign_key(ids: list[int]) -> int | None:
        return rng.choices(
            [ids[-1], rng.choice(ids), None, 77_777], weights=[33, 60, 4, 3]
        )[0]

    def sample_amount() -> Decimal | None:
        return (text := rng.choice(TOTALS)) and Decimal(text)

    def sample_invoice_date() -> datetime | None:
        offset = timedelta(
            minutes=30 * rng.randrange(5), microseconds=rng.choice([0, 0, 1])
        )
        return (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.1
            else rng.choice(PEAK_TIMESTAMPS) + offset
        )

    tables = {
        "genres": [
            {"genre_id": genre_id, "genre_name": name}
            for genre_id, name in enumerate(["a", "a", None, "g" * 121])
        ],
        "albums": [
            {
                "album_id": album_id,
                "title": rng.choice([*TEXTS, "😀" * 160, "t" * 161]),
                "artist_id": sample_foreign_key(artist_ids),
            }
            for album_id in album_ids
        ],
        "tracks": [
            {
                "track_id": track_id,
                "album_id": sample_foreign_key(album_ids),
                "genre_id": sample_foreign_key([0, 1, 2, 3]),
            }
            for track_id in [*album_ids[3:], 77_777]
        ],
        "artist_extracts": _generate_extract_histories(
            rng, "artist_id", artist_ids, LOAD_DATES[1:], {"artist_name": NAMES}
        ),
        "customer_extracts": _generate_extract_histories(
            rng, "customer_id", customer_ids, LOAD_DATES, _customer_values()
        ),
        "invoices": [
            {
                "invoice_id": invoice_id,
                "customer_id": sample_foreign_key(customer_ids),
                "invoice_date": sample_invoice_date(),
                "billing_address": rng.choice([*TEXTS, "s" * 40_000]),
                **{
                    f"billing_{part}": rng.choice(TEXTS[:5])
                    for part in ("city", "state", "country")
                },
                "total": sample_amount(),
                "extract_date": rng.choice(LOAD_DATES[:1] + LOAD_DATES[2:]),
            }
            for invoice_id in invoice_ids
        ],
        "invoice_lines": [
            {
                "invoice_line_id": line_id,
                "invoice_id": sample_foreign_key(invoice_ids),
                "track_id": sample_foreign_key(rng.choice([album_ids, album_ids[-6:]])),
                "unit_price": sample_amount(),
                "quantity": rng.choice([None, 0, 1, 1, 1, 2, -3, 10**12]),
                "extract_date": rng.choice(LOAD_DATES),
            }
            for line_id in [*EXTREME_IDS, *range(1, 3000)]
        ],
    }
    tables["landed_records"] = _generate_landing_records(rng, tables)
    for name in ("artist_extracts", "customer_extracts", "invoices", "invoice_lines"):
        rows = tables[name]
        rows += rng.sample(rows, len(rows) // 10) + [rows[-1]] * (len(rows) // 2)
        rng.shuffle(rows)
    return tables


def _customer_values() -> dict[str, list]:
    return {
        **dict.fromkeys(CUSTOMER.text_lengths, TEXTS),
        "first_name": NAMES,
        "last_name": ["Lee", "Lee", "Lee", "lee", "Le", None],
        "city": ["a", "a", "a", "A", "", None],
        "country": ["c", "c", "c", "c ", "", None],
        "postal_code": [None, "", "00123", "1234567890"],
        "phone": [
            None,
            "",
            "n/a",
            "(0) 1",
            "01",
            "٠١",
            *[f"+0 {number}" for number in range(100, 200)],
        ],
        "email": [
            None,
            " ",
            " M1@x.example ",
            "É@x.example",
            "é@x.example",
            *[f"m{n}@x.example" for n in range(99)],
        ],
        "support_rep_id": [None, 1, 2, -(2**63)],
    }


def _generate_extract_histories(
    rng: Random,
    key_column: str,
    member_ids: list[int],
    load_dates: list[date],
    column_values: dict,
) -> list[dict]:
    """Generate dated snapshots in which each dimension member may be missing or have one attribute changed."""
    rows = []
    for member_id in member_ids:
        attributes = {
            column: rng.choice(choices) for column, choices in column_values.items()
        }
        for load_date in load_dates:
            if rng.random() < 0.7:
                column = rng.choice(list(column_values))
                attributes[column] = rng.choice(column_values[column])
            if rng.random() < 0.75:
                rows.append(
                    {key_column: member_id, **attributes, "extract_date": load_date}
                )
    return rows


def _generate_landing_records(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    def format_csv_field(value: object) -> str:
        if rng.random() < 0.01:
            return rng.choice(MALFORMED_FIELDS)
        if value is None:
            return ""
        text = (
            value.isoformat(" ", "seconds")
            if isinstance(value, datetime)
            else str(value)
        )
        text = text.zfill(rng.choice([1, 1, 5])) if isinstance(value, int) else text
        must_quote = text == "" or any(character in text for character in '",\r\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    raw_records = [
        ("playlist", "1,a"),
        ("Genre", "1,a"),
        ("genre", None),
        ("genre", ""),
        ("genre", ","),
        ("genre", ",a"),
    ]
    for name, rows in tables.items():
        layout = TABLES[name]
        snapshot = list({row[layout.key]: row for row in rows}.values())
        for row in snapshot + rng.sample(rows, len(snapshot) // 10):
            fields = [
                format_csv_field(row.get(column))
                for column in layout.columns
                if column != "extract_date"
            ]
            raw_records.append((layout.name, ",".join(fields)))
    return [
        {
            "record_id": index - 5,
            "file_name": f"file-{index % 3}.csv",
            "source_table": table,
            "record_text": text,
        }
        for index, (table, text) in enumerate(raw_records)
    ]
