"""Small input tables for the tests. All values, including the malformed ones, are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.columns import SALE_COLUMNS, SALE_HEADERS, VALUE_COLUMNS

TEXT, TIME = pa.string(), pa.timestamp("us")
_SALE_FIELDS = [(name, TEXT) for name in SALE_COLUMNS]
_RECORD_SCHEMA = pa.schema(
    [*_SALE_FIELDS, ("file_name", TEXT), ("ingest_datetime", TIME)]
)

SCHEMAS = {
    "pos_records": _RECORD_SCHEMA,
    "hub_records": _RECORD_SCHEMA,
    "pos_snapshots": pa.schema([*_SALE_FIELDS, ("ingest_datetime", TIME)]),
    "pos_files": pa.schema(
        [("file_name", TEXT), ("arrived_at", TIME), ("content", TEXT)]
    ),
    "pos_corrections": pa.schema(
        [
            ("correction_id", pa.int64()),
            ("transaction_id", TEXT),
            ("change_kind", TEXT),
            *((name, TEXT) for name in VALUE_COLUMNS),
            ("changed_at", TIME),
            ("received_at", TIME),
        ]
    ),
    "refresh_runs": pa.schema(
        [
            ("run_id", pa.int64()),
            ("source_path_sales", TEXT),
            ("start_date", TEXT),
            ("end_date", TEXT),
            ("requested_at", TIME),
        ]
    ),
    "feast_days": pa.schema(
        [
            ("holiday_name", TEXT),
            ("month_number", pa.int32()),
            ("day_of_month", pa.int32()),
        ]
    ),
}

HEADER = ",".join(SALE_HEADERS.values())
NOON = datetime(2025, 6, 15, 12)


def record(transaction_id: str | None = "T1", **overrides: object) -> dict:
    """Build a valid raw record with optional field overrides."""
    defaults = {
        "transaction_id": transaction_id,
        "item": "Tea",
        "quantity": "2",
        "price_per_unit": "1.50",
        "total_spent": "3.00",
        "payment_method": "Cash",
        "location": "Quay",
        "transaction_date": "2025-06-14",
        "file_name": "inbox/a/tills.csv",
        "ingest_datetime": NOON,
    }
    return defaults | overrides


def make_correction(
    correction_id: int,
    transaction_id: str | None,
    changed_at: datetime | None,
    **overrides: object,
) -> dict:
    """Build an upsert correction received at ``changed_at`` (``NOON`` if null), with optional field overrides."""
    message = {
        "correction_id": correction_id,
        "change_kind": "upsert",
        "changed_at": changed_at,
    }
    return (
        record(transaction_id)
        | message
        | {"received_at": changed_at or NOON}
        | overrides
    )


def make_dataframe(
    spark: SparkSession, rows: list[dict], table: str = "pos_records"
) -> DataFrame:
    schema = SCHEMAS[table]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, schema),
        from_arrow_schema(schema, prefer_timestamp_ntz=True),
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


MISSING_VALUES = [None, "ERROR", "UNKNOWN"]
EDGE_CASE_VALUES = {
    "transaction_id": ["", " T1", "error", " ERROR"],
    "item": [
        " Tea ",
        "tea",
        "\tTea",
        "Other",
        "",
        "  ",
        " UNKNOWN ",
        "Café",
        "Cafe\u0301",
        "\U0001f950",
        "\uff21",
    ]
    + ['a,"b"\r\nc\\', "note " * 800],
    "quantity": ["0", "-1", "+2", " 3 ", "\t4\n", "2.0", "two"]
    + ["2147483647", "2147483648", "-2147483648", "\u0663", ""],
    "price_per_unit": [
        "0",
        "-1.5",
        "1e2",
        "1.550E+00",
        ".5",
        "5.",
        "NaN",
        "Infinity",
        "2,50",
        "0.00005",
        "-0.00005",
    ]
    + [
        "0.0001",
        "1e-30",
        "1e400",
        " 2.5\t",
        "2.5f",
        "0x10",
        "1_000",
        ".",
        "99999999999999.9999",
        "100000000000000",
    ],
    "payment_method": ["Wallet", "Voucher", " Cash", "card", " ERROR", "Unknown", ""],
    "location": [
        "Quay ",
        "QUAY",
        "Park, North",
        " UNKNOWN",
        "Unknown",
        "",
        "\U0001f3d6",
        "\uff21",
    ],
    "transaction_date": [
        "2023-12-31",
        "2024-01-01",
        "2025-12-31",
        "2026-01-01",
        "2024-02-29",
        "2024",
        "2025-2",
    ]
    + [
        "2024-02-30",
        "2024-1-5 x",
        "2024-12-25T",
        " 2024-12-30\n",
        "20240105",
        "31/01/2024",
        "+2024-01-01",
    ]
    + [
        "12024-01-01",
        "1500-06-01",
        "9999-12-31",
        "0000-01-01",
        "2024-01 x",
        "2024-03-31T02:30:00",
        "",
    ],
}
EDGE_CASE_VALUES["total_spent"] = EDGE_CASE_VALUES["price_per_unit"]


def _random_sale(rng: random.Random, sale_date: date) -> dict:
    """Generate a sale from a small item list. Each field has a 20% chance of getting a missing or edge-case value."""
    item, price = rng.choice(
        [
            ("Tea", 1.5),
            ("Tea", 1.5),
            ("Tea", 1.65),
            ("Bun", 1.1),
            ("Soup", 4.25),
            ("Sample", None),
        ]
    )
    quantity = rng.randint(1, 4)
    sale = {
        "transaction_id": "T0" if rng.random() < 0.2 else f"T{rng.randrange(300)}",
        "item": item,
        "quantity": str(quantity),
        "price_per_unit": price and rng.choice([str(price), f"{price:.2f}"]),
        "total_spent": f"{quantity * (price or 3.37):.2f}",
        "payment_method": rng.choice(["Cash", "Card"]),
        "location": rng.choice(["Quay", "Quay", "Park", "Gate"]),
        "transaction_date": sale_date.isoformat(),
    }
    for name in SALE_COLUMNS:
        if rng.random() < 0.2:
            sale[name] = rng.choice(
                rng.choice([MISSING_VALUES, EDGE_CASE_VALUES[name]])
            )
    return sale


def _records(rng: random.Random) -> list[dict]:
    """Generate uploads whole days apart to hit the 3, 7, 14 and 30-day boundaries exactly. Some are redelivered."""
    rows, ingest_ts = [], datetime(2023, 12, 30, 2, 30)
    for i in range(130):
        ingest_ts += timedelta(days=rng.choice([0, 1, 3, 4, 7, 14, 15]))
        file_name = (
            rng.choice(["inbox/a/", "inbox/ab/", "inbox/a/x/", "in_ox/%/", ""])
            + f"{i}.csv"
        )
        days = [
            ingest_ts.date() - timedelta(rng.choice([0, 0, 0, 1, 7, 8, -1, 364]))
            for _ in range(rng.randint(1, 20))
        ]
        sales = [_random_sale(rng, day) for day in days]
        sales += sales[: rng.choice([0, 0, 2])]
        rows += [
            sale | {"file_name": file_name, "ingest_datetime": ingest_ts}
            for sale in sales
        ]
        for attempt, delay in enumerate(
            rng.choice([[], [], [], [0], [14, 28], [10, 20, 35]])
        ):
            redelivery_ts = ingest_ts + timedelta(
                days=delay, microseconds=rng.choice([0, 0, 1])
            )
            rows += [
                sale
                | {
                    "file_name": f"{file_name}.{attempt}",
                    "ingest_datetime": redelivery_ts,
                }
                for sale in sales
            ]
    # This timestamp falls in the DST gap of time zones that switch to summer time on this date.
    rows.append(record(ingest_datetime=datetime(2024, 3, 31, 2, 30)))
    rng.shuffle(rows)
    return rows


def _random_snapshots(rng: random.Random) -> list[dict]:
    rows, snapshot = [], [
        _random_sale(rng, date(2025, 7, 1) + timedelta(rng.randrange(60)))
        for _ in range(150)
    ]
    for month in (9, 10, 11, 12):
        rows += [
            sale | {"ingest_datetime": datetime(2025, month, 1, 3)} for sale in snapshot
        ]
        updated = [
            sale | {"price_per_unit": rng.choice(["1.5", "1.50", None])}
            for sale in snapshot[:30]
        ]
        snapshot = (
            updated
            + snapshot[50:]
            + snapshot[-5:]
            + [_random_sale(rng, date(2025, month, 9)) for _ in range(20)]
        )
        rng.shuffle(snapshot)
    return rows


def _random_corrections(rng: random.Random, records: list[dict]) -> list[dict]:
    rows = []
    for i, sale in enumerate(rng.sample(records, 250)):
        received_at = sale["ingest_datetime"] + timedelta(
            days=rng.choice([-8, -7, 0, 5, 30, 31])
        )
        correction = _random_sale(rng, received_at.date()) | {
            "correction_id": i * 7919 % 1000,
            "transaction_id": rng.choice([sale["transaction_id"]] * 5 + [f"new{i}"]),
            "change_kind": rng.choice(["upsert"] * 6 + ["void", "void", "VOID", None]),
            "changed_at": rng.choice(
                [None, *(datetime(2025, 1, day) for day in range(1, 9)), received_at]
            ),
            "received_at": received_at,
        }
        rows += [correction] * rng.choice([1, 1, 2])
    return rows


def _files(rng: random.Random) -> list[dict]:
    headers = list(SALE_HEADERS.values())
    layouts = [
        headers,
        headers[::-1],
        [*headers, "Till Number"],
        [name.upper() for name in headers],
        headers[1:],
    ]
    layouts += [
        ["Qty", *headers, "item"],
        ["", "file_name", "a.b`c", "É", "é", "${x}", "total_spent", *headers],
    ]
    names = [
        "inbox/a b/1+1.csv",
        "inbox/_late/.hidden.csv",
        "100%25.csv",
        "a:b=c.csv",
        "../up.csv",
        "inbox/[ñ]*.csv",
    ]

    def to_csv_field(value: str | None) -> str:
        value = (value or "").translate({ord(char): " " for char in '"\r\n'})
        return f'"{value}"' if "," in value or rng.random() < 0.05 else value

    contents = ["", "\ufeff", " \n\r\n", HEADER, f"\ufeff\n{HEADER}\r\n"]
    contents += ["n,big,x,day\n1,3000000000,NaN,2024-02-29\n-2,+1,1e3,\n"]
    for i in range(24):
        layout = layouts[i % len(layouts)]
        lines = [",".join(layout)]
        for _ in range(rng.randint(1, 25)):
            sale = _random_sale(rng, date(2024, 1, 1) + timedelta(rng.randrange(730)))
            values = {
                header.lower(): sale[name] for name, header in SALE_HEADERS.items()
            }
            line = ",".join(
                to_csv_field(values.get(name.lower(), str(rng.randrange(9))))
                for name in layout
            )
            lines.append(
                rng.choice(
                    [line] * 12
                    + [line + ",", "T1,Tea", "", "  ", ",", "-- restarted --", lines[0]]
                )
            )
        newline = rng.choice(["\n", "\r\n", "\r"])
        contents.append(
            rng.choice(["", "\ufeff", " " + newline])
            + newline.join(lines)
            + rng.choice(["", newline])
        )
    contents += ["", contents[8], contents[8], contents[9] + "\n"]
    arrivals = [
        datetime(2024, 2, 1, 0, 0, 0, 7),
        datetime(2024, 7, 1),
        datetime(2025, 1, 1),
        datetime(2025, 9, 1),
    ]
    names = [
        *(f"inbox/d{i % 3}/{i}.csv" for i in range(len(contents) - len(names))),
        *names,
    ]
    return [
        {"file_name": name, "arrived_at": rng.choice(arrivals), "content": text}
        for name, text in zip(names, contents)
    ]


def _random_refresh_runs(rng: random.Random) -> list[dict]:
    paths = [
        "inbox/a/",
        "inbox/a",
        "inbox/",
        "i",
        "in_ox/%/",
        "INBOX/",
        " inbox/",
        "inbox/a/1",
        "outbox/",
        "",
        "  ",
        None,
    ]
    dates = [
        "2024-01-01",
        "2024-2-29",
        " 2024-12-25 23:59",
        "2025",
        "2025-06-30",
        "2025-12-31",
        "1999-12-01",
        "2040-12",
    ]
    dates += [None, "", "today", "2025-02-29", "2025-12-31'); --"]
    run_params = (
        (rng.choice(paths), rng.choice(dates), rng.choice(dates)) for _ in range(80)
    )
    return [
        dict(zip(SCHEMAS["refresh_runs"].names, (run_id, *run, NOON)))
        for run_id, run in enumerate(run_params)
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write all input tables with ties, duplicates, boundary values and slightly malformed values."""
    rng = random.Random(seed)
    records = _records(rng)
    holidays = [
        ("Leap", 2, 29),
        ("b", 1, 1),
        ("B", 1, 1),
        ("B", 1, 1),
        ("None", 2, 30),
        (None, 5, 5),
        ("Pay", None, 15),
    ]
    return write_tables(
        data_dir,
        pos_records=records,
        hub_records=records,
        pos_snapshots=_random_snapshots(rng),
        pos_corrections=_random_corrections(rng, records),
        pos_files=_files(rng),
        refresh_runs=_random_refresh_runs(rng),
        feast_days=[
            dict(zip(SCHEMAS["feast_days"].names, holiday)) for holiday in holidays
        ],
    )
