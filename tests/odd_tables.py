"""Generate small input tables by sampling from pools of edge-case values.

All values, including names, emails and malformed CSV text, are synthetic test data.
"""

import random
import re
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from siltworks.retail import DATABASE_SOURCES, FEED_COLUMNS, INPUT_SCHEMAS, INPUT_TABLE

at = datetime.fromisoformat

# Timestamps around every boundary date the jobs use, with multiple batches on some days.
BATCH_TIMES = [
    at(text)
    for text in (
        "2024-06-01 02:00:00",
        "2024-06-07 02:00:00",
        "2024-06-10 02:00:00",
        "2024-06-10 02:00:01",
        "2024-06-14 23:59:59",
        "2024-06-15 00:00:00",
        "2024-06-24 00:00:00",
        "2024-06-30 02:00:00",
        "2024-06-30 15:00:00",
        "2024-06-30 15:00:00.250",
        "2024-07-01 00:00:00",
    )
]
TIMES = [
    at(text)
    for text in (
        "1900-01-01 00:00:00",
        "1969-12-31 23:59:59.900",
        "2023-03-31 23:59:59.999999",
        "2024-03-10 02:30:00",
        "2024-03-31 02:30:00.250",
        "2024-06-14 12:00:00",
        "2024-06-14 12:00:00.000001",
        "2024-06-29 08:00:00",
    )
]
ORDER_TIMES = [*TIMES[2:], at("2023-06-02 00:00:00"), at("2023-12-31 23:00:00")]
WATERMARKS = [
    "2024-06-14 12:00:00",
    "2024-06-14 12:00:00.000001",
    "2024-03-10 02:30:00.5",
    "2024-06-14 12:00:00.1234567",
    "2024-06-31 00:00:00",
    "2024-06-20 24:00:00",
    "2024-06-20T10:00:00",
    "2024-06-20 10:00:00\n",
    "0000-01-01 00:00:00",
    "2024-06-20",
    " ",
    "",
]
INTEGERS = ["7", " 007", "\t7\n", "-0", "00", "-3", "2147483647", "-2147483648"]
LARGE_INTEGERS = [
    "2147483648",
    "9223372036854775807",
    "9223372036854775808",
    "0" * 30 + "5",
    "9" * 37,
]
DECIMALS = [
    "1.5",
    "-20.125",
    "0.00000010",
    "-0.0",
    "3.14159",
    "999999999999999.9990",
    "1" * 16,
]
DATES = ["2024-02-29", "2024-03-10 02:30:00", " 2024-01-02 \t03:04:05 ", "0001-01-01"]
UNPARSABLE_VALUES = [
    "",
    "n/a",
    "1e3",
    ".5",
    "5.",
    "+1",
    "١٢",
    "2023-02-29",
    "2024-01-02T03:04:05",
    "0000-01-01",
]
CSV_FIELDS = ["", '""', "x", " é ", '"a,b"', '"say ""hi"""', '""""', "back\\", "cr\rin"]
MALFORMED_CSV_FIELDS = ['"open', 'in"side', '"a"b', '"a" ', '"a\\"b"']
CSV_HEADERS = [
    "customer_id,full_name,notes",
    "full_name,customer_id,notes",
    "customer_id,notes,referrer",
    "customer_id,notes,Notes,notes",
    "customer_id,,we`ird ${name}.x,batch_ts",
    "full_name,notes",
    "customer_id",
]
EMAILS = [
    "a@x.example",
    " A@X.example ",
    "é@x.example",
    "É@x.example",
    "b@x.example",
    "none",
    " ",
]
TABLE_NAMES = [
    "Customer",
    "customer ",
    "Product",
    "SalesOrderDetail",
    "Ärger",
    "ärger",
    "plain",
    " ",
    "",
]
FILE_NAMES = [
    "Feed.csv",
    "FEED.csv ",
    "a.csv.csv",
    ".csv",
    "CustomerSourceDrop.csv",
    " ",
    "",
    None,
    None,
]

VALUE_POOLS = {
    "string": [
        "NA",
        "na",
        "",
        " ",
        "Köln",
        "KÖLN ",
        " köln",
        "Koln",
        "unknown",
        "😀",
        "ｚ",
        "x" * 3000,
    ],
    "boolean": [True, False],
    "tinyint": [-1, 0, 5],
    "smallint": [-1, 0, 1, 2, 32767],
    "bigint": [-1, *range(1, 13)],
    "timestamp_ntz": TIMES,
    "decimal(8,2)": ["-1", "0.5", "999999.99"],
    "decimal(19,4)": ["-1", "0", "0.0001", "0.01", "1", "1.01", "2.0101", "100.5"],
    "decimal(38,6)": [
        "-1",
        "0",
        "0.000001",
        "0.99",
        "1",
        "1.01",
        "1.010001",
        "1.019899",
        "2",
    ],
    "order_date": ORDER_TIMES,
    "culture": ["en", "EN", "NA"],
    "email_address": EMAILS,
    "phone": [
        "555-0100 1",
        "(555) 01001",
        "5550101",
        "555010",
        "1 000 0000",
        "+٥550102",
        "5550102",
    ],
    "source_table": [s.name for s in DATABASE_SOURCES if s.nullable_keys]
    + ["productmodel"],
    "product_model_id": [-1, 1, 2, 3],
    "product_description_id": [-1, 1, 2],
    "schema_name": ["Retail", "Retail", "retail ", " Retail", "FileIngest", ""],
    "table_name": TABLE_NAMES,
    "file_name": FILE_NAMES,
    "source_type": ["SQL", "sql ", "File", "API", " "],
    "primary_key_columns": ["a", " a , b,,a ", ",", "", "customer_id", "customer_id"],
    "watermark_value": WATERMARKS,
    "new_watermark_value": WATERMARKS,
    "report_kind": ["table"] * 6 + ["run", "Table"],
    "adf_name": ["north", "North"],
    "pipeline_group_id": ["g1", "G1", "g2", "g3", ""],
    "table_load_status": ["Succeeded", "SUCCEEDED ", " Succeeded", "Failed"],
}


def write_edge_case_tables(folder: Path, seed: int, rows: int = 60) -> str:
    """Write every input table to ``folder`` with about ``rows`` rows each (empty if ``rows`` is 0)."""
    rng = random.Random(seed)
    tables = {
        INPUT_TABLE[source.name]: _batches(
            rng, INPUT_TABLE[source.name], source.keys, rows
        )
        for source in DATABASE_SOURCES
    }
    tables["bronze_customer_feed"] = _random_feed_records(rng, rows * 2)
    tables["source_registry"] = _with_duplicates(
        rng, _random_rows(rng, "source_registry", rows)
    )
    tables["run_reports"] = _random_reports(rng, rows * 6)
    tables["lake_files"] = _random_listing(rng, rows * 3)
    return write_tables(folder, **tables)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        schema = pa.schema(
            [(column, _arrow_type(dtype)) for column, dtype in _parse_columns(name)]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _parse_columns(table: str) -> list[tuple[str, str]]:
    return re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", INPUT_SCHEMAS[table])


def _arrow_type(dtype: str) -> pa.DataType:
    if dtype.startswith("decimal"):
        return pa.decimal128(*map(int, re.findall(r"\d+", dtype)))
    aliases = {
        "tinyint": "i1",
        "smallint": "i2",
        "bigint": "i8",
        "timestamp_ntz": "timestamp[us]",
    }
    return pa.type_for_alias(aliases.get(dtype, dtype))


def _random_rows(rng: random.Random, table: str, count: int, filled=()) -> list[dict]:
    def sample_value(column: str, dtype: str):
        if column not in filled and rng.random() < 0.12:
            return None
        value = rng.choice(VALUE_POOLS.get(column, VALUE_POOLS[dtype]))
        return Decimal(value) if dtype.startswith("decimal") else value

    return [
        {column: sample_value(column, dtype) for column, dtype in _parse_columns(table)}
        for _ in range(count)
    ]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + [row for row in rows if rng.random() < 0.2]
    return rng.sample(rows, len(rows))


def _batches(
    rng: random.Random, table: str, keys: tuple[str, ...], count: int
) -> list[dict]:
    is_product_text = table == "bronze_product_text"
    rows = _random_rows(
        rng,
        table,
        count * len(keys),
        filled=("source_table",) if is_product_text else keys,
    )
    missing_id = rng.choice(VALUE_POOLS["bigint"])
    rows_by_key = {}
    for row in _with_duplicates(
        rng, [row for row in rows if row[keys[0]] != missing_id]
    ):
        row = {**row, "batch_ts": rng.choice(BATCH_TIMES)}
        rows_by_key[
            tuple(row.get(name) for name in (*keys, "source_table", "batch_ts"))
        ] = row
    return _with_duplicates(rng, list(rows_by_key.values()))


def _random_feed_records(rng: random.Random, count: int) -> list[dict]:
    column_pools = {
        "credit_limit": INTEGERS + DECIMALS,
        "email_address": EMAILS,
        "fax": [None],
    }
    column_pools |= {"feed_timestamp": DATES, "signup_date": DATES}
    notes_pools = [
        INTEGERS + LARGE_INTEGERS[:2],
        LARGE_INTEGERS[:4],
        LARGE_INTEGERS,
        DECIMALS,
        DATES,
        [None],
    ]
    pools = {
        (batch, name): (
            rng.choice(notes_pools)
            if name == "notes"
            else column_pools.get(name, INTEGERS)
        )
        for batch in BATCH_TIMES
        for name in FEED_COLUMNS
    }

    def make_record(record_id: int) -> dict:
        batch = rng.choice(BATCH_TIMES)
        values = {
            name: rng.choice(
                UNPARSABLE_VALUES + LARGE_INTEGERS
                if rng.random() < 0.04
                else [*pools[batch, name], None]
            )
            for name in FEED_COLUMNS
        }
        return {"record_id": record_id, "batch_ts": batch, **values}

    records = _with_duplicates(rng, [make_record(i) for i in range(count)])
    return [{**row, "record_id": i} for i, row in enumerate(records)]


def _random_reports(rng: random.Random, count: int) -> list[dict]:
    starts = [
        at("2024-03-10 01:59:59.900"),
        at("2024-06-27 23:50:00"),
        at("2024-06-29 23:50:00"),
    ]
    offsets = [-5, 0, 0.2, 300, 600, 601, 86_400, 87_000, 87_001]
    reports = _random_rows(rng, "run_reports", count, filled=("report_kind",))
    for i, report in enumerate(reports):
        start = rng.choice(starts) + timedelta(seconds=rng.choice(offsets))
        end = start + timedelta(seconds=rng.choice(offsets))
        report["report_id"] = 3 * i - 40
        report["job_start_date"] = report["job_start_date"] and start
        report["job_end_date"] = report["job_end_date"] and end
        if rng.random() < 0.4:
            report |= {
                "schema_name": "Retail",
                "table_name": "Address",
                "file_name": None,
            }
    return _with_duplicates(rng, reports)


def _random_listing(rng: random.Random, count: int) -> list[dict]:
    entries = {}
    for i in range(count):
        path, text = (
            _random_landing_file(rng, i)
            if i % 3 == 0
            else (_random_bronze_path(rng), None)
        )
        size = rng.choice([0, 1, 2, 3])
        modified_at = rng.choice(BATCH_TIMES[:4])
        entries[path] = {
            "file_path": path,
            "file_size": size,
            "modified_at": modified_at,
            "file_text": text,
        }
    return list(entries.values())


def _random_bronze_path(rng: random.Random) -> str:
    table = rng.choice(["Address", "address ", "Feed", "a.*", "00"])
    day = rng.choice(
        ["2024/06/28"] * 4
        + ["2024/06/30", "2024/06/31", "2024/6/28", "0000/01/01", "2024/06"]
    )
    timestamp = rng.choice(
        ["2024-06-28_02-00-00", "2024-06-28_15-00-00", "2024-03-10_02-30-00"] * 3
        + ["2024-02-30_02-00-00", "2024-06-28_24-00-00", "2024-6-28_02-00-00", ""]
    )
    template = rng.choice(
        ["{0}_{1}.parquet"] * 4
        + [
            "{1}.parquet",
            "{0}_{0}_{1}.parquet.parquet",
            "{1}",
            "{0}_{1}.parquet\n",
            "_SUCCESS",
            "x/y",
        ]
    )
    return f"bronze/{rng.choice(VALUE_POOLS['schema_name'])}/{table}/{day}/{template.format(table, timestamp)}"


def _random_landing_file(rng: random.Random, index: int) -> tuple[str, str | None]:
    folder = rng.choice(
        ["FileIngest/CustomerSourceDrop"] * 5
        + [
            "FileIngest/CustomerSourceDrop/old",
            "FileIngest/Feed",
            "FileIngest/fé ed=%",
            "Other/007",
        ]
    )
    header = rng.choice(CSV_HEADERS)

    def make_line() -> str:
        ids = ["1", " 2 ", "003", '"3"', "4", "", "-1", "1" * 19]
        fields = [
            rng.choice(ids if n == "customer_id" else CSV_FIELDS)
            for n in header.split(",")
        ]
        malformed = [
            fields[:-1],
            [*fields, "x"],
            [*fields[1:], rng.choice(MALFORMED_CSV_FIELDS)],
            [],
        ]
        return ",".join(rng.choice(malformed) if rng.random() < 0.3 else fields)

    newline = rng.choice(["\n", "\r\n"])
    body = newline.join([header, *(make_line() for _ in range(rng.randrange(8)))])
    text = (
        rng.choice(["", "", "\N{BYTE ORDER MARK}"])
        + body
        + rng.choice(["", newline, "\r"])
    )
    text = rng.choice([text] * 12 + [None, "", "\nx\n"])
    return f"landing/{folder}/{rng.choice('aZé')}{index}.csv", text
