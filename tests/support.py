"""Helpers for writing small test tables and comparing results."""

import csv
import io
import json
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from starmart.crosscheck import complete
from starmart.sources.staging import ALL_SOURCES, SOURCE_FILE
from starmart.sources.store import Snapshot

_TEXT = pa.string()
_SIZE = pa.int64()
_TIME = pa.timestamp("us")
SCHEMAS = {
    **{
        s.table: pa.schema([(c, _TEXT) for c in (*s.columns, SOURCE_FILE)])
        for s in ALL_SOURCES
    },
    "export_files": pa.schema({"file_path": _TEXT, "content": _TEXT}),
    "stored_objects": pa.schema(
        {"object_key": _TEXT, "size_bytes": _SIZE, "stored_at": _TIME}
    ),
    "weather_files": pa.schema(
        {"file_name": _TEXT, "received_at": _TIME, "body": _TEXT}
    ),
}


def write_table(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    schema = SCHEMAS[table]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def write_empty_shop(folder: Path) -> str:
    """Write an empty dataset: header-only exports and one weather file with no hourly data."""
    return write_tables(
        folder,
        export_files=[(f"day/{s.name}.csv", ",".join(s.columns)) for s in ALL_SOURCES],
        weather_files=[
            ("weather_bay_20171002T000000Z.json", 0, build_weather_body([]))
        ],
    )


def order(
    order_id,
    customer="c1",
    status="delivered",
    purchased="2017-03-01 10:00:00",
    delivered=None,
    estimated=None,
    export="2017-03",
):
    timestamps = (purchased, None, None, delivered, estimated)
    return (order_id, customer, status, *timestamps, f"orders_{export}.csv")


def item(
    order_id, number="1", product="p1", seller="s1", price="10.00", export="2017-03"
):
    return (
        order_id,
        number,
        product,
        seller,
        price,
        "1.00",
        f"order_items_{export}.csv",
    )


def payment(order_id, number="1", value="11.00", export="2017-03"):
    return (order_id, number, "card", "1", value, f"order_payments_{export}.csv")


def build_small_shop(**overrides) -> dict[str, list]:
    """Build staging tables that pass every check, replacing any given in ``overrides``."""
    return {
        "raw_orders": [order("o1"), order("o2", "c2", purchased="2017-04-02 09:00:00")],
        "raw_order_items": [
            item("o1"),
            item("o1", "2", "p2", price="5.50"),
            item("o2"),
        ],
        "raw_order_payments": [payment("o1", value="17.50"), payment("o2")],
        "raw_customers": [
            ("c1", "ann", "north town", "NT", "customers.csv"),
            ("c2", "ann", "south town", "ST", "customers.csv"),
        ],
        "raw_products": [
            ("p1", "velas", "225.5", "products.csv"),
            ("p2", None, "", "products.csv"),
        ],
        "raw_sellers": [("s1", "west town", "WT", "sellers.csv")],
        "raw_category_translation": [("velas", "candles", "category_translation.csv")],
    } | overrides


def to_csv_text(header: Sequence[str], rows: Iterable[Sequence], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *rows])
    return buffer.getvalue()


def write_exports(folder: Path, tables: dict[str, list]) -> str:
    """Write staging tables to ``folder`` as CSV export files."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        text = to_csv_text(SCHEMAS[table].names[:-1], (row[:-1] for row in rows))
        (folder / f"shop_{table.removeprefix('raw_')}_dataset.csv").write_bytes(
            text.encode()
        )
    return str(folder)


def build_weather_body(
    times: Sequence, temperatures: Sequence | None = None, **overrides
) -> str:
    """Build a weather JSON payload; ``overrides`` replace hourly arrays or top-level fields."""
    hourly = {
        "time": times,
        "temperature_2m": [20.0] * len(times) if temperatures is None else temperatures,
        "relative_humidity_2m": [50] * len(times),
        "precipitation": [0.0] * len(times),
    }
    hourly |= {name: overrides.pop(name) for name in list(overrides) if name in hourly}
    return json.dumps(
        {"latitude": -3.5, "longitude": 40, "hourly": hourly} | overrides, indent=1
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return (value is None, round(value, 6) if isinstance(value, float) else value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def run_sql(folder: str, statement: str):
    """Run a statement and its SQL dependencies in DuckDB against the tables in ``folder``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection.sql(complete(statement))


def run_reference_query(folder: str, query: str):
    """Run the reference SQL for ``query`` against the tables in ``folder``."""
    return run_sql(folder, f"-- uses: {query}\nSELECT * FROM {query}")


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal, ignoring order and allowing a small tolerance for floats."""
    approx_expected = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )
        for row in sort_rows(expected)
    ]
    assert sort_rows(actual) == approx_expected


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def corrupt_table_files(
    snapshot: Snapshot, table: str, sparing: str = "no file"
) -> set[str]:
    """Corrupt a table's files so that reading them fails, and return their names.

    Files matching the ``sparing`` regex are left intact.
    """
    corrupted_files = {
        file for file in snapshot.files(table) if not re.search(sparing, file)
    }
    for file in corrupted_files:
        Path(snapshot.folder(table), file).write_text("not Parquet")
    return corrupted_files
