"""Test that CSV exports are loaded into staging and the raw zone without data loss or corruption."""

import csv
import io
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from starmart.errors import CheckFailed, SettingsError, SourceError
from starmart.jobs import queries
from starmart.jobs.landing import column_names, land
from starmart.quality.queries import (
    export_header_check,
    item_arrival_delay,
    raw_zone_reconciliation,
)
from starmart.settings import DATASET_SETTING
from starmart.sources import raw_zone
from starmart.sources.exports import EXPORTS_SCHEMA, read_exports
from starmart.sources.staging import PRODUCTS, REVIEWS, SELLERS, Staging
from tests.support import (
    to_csv_text,
    sort_rows,
    item,
    collect_sorted_rows,
    build_small_shop,
    write_exports,
)

BOM = "\N{BYTE ORDER MARK}"

# Synthetic text fragments that cover CSV parsing edge cases.
CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\n\n",
    "\\",
    " ",
    "\t",
    "é",
    "\U0001f600",
    "NA",
    "007",
]


def generate_edge_case_records(count: int) -> list[tuple[str, str, str]]:
    rng = Random(count)
    return [
        (
            str(n),
            *(
                "x".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(2, 5)))
                for _ in range(2)
            ),
        )
        for n in range(count)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_landing_preserves_special_characters_and_long_values(store, table, line_end):
    records = [*generate_edge_case_records(200), ("long", '"a,\n' * 50_000, " ")]
    content = BOM + to_csv_text(["id", "a", "b"], records, lineterminator=line_end)
    land(
        table(EXPORTS_SCHEMA, [("day/notes.csv", content.removesuffix(line_end))]),
        store,
    )
    assert collect_sorted_rows(store.read("shop_notes")) == sort_rows(
        (*r, "day/notes.csv") for r in records
    )


def test_oversized_export_row_is_written_by_multiple_tasks(
    store, table, many_partitions, monkeypatch
):
    monkeypatch.setattr("starmart.jobs.landing.HUGE_ROW_BYTES", 100)
    records = generate_edge_case_records(200)
    files = [
        ("1/notes.csv", to_csv_text(["id", "a", "b"], records)),
        ("2/notes.csv", "id\nsmall"),
    ]
    land(table(EXPORTS_SCHEMA, files), store)
    landed_df = store.read("shop_notes").select("id", "a", "b")
    assert collect_sorted_rows(landed_df) == sort_rows(
        [*records, ("small", None, None)]
    )
    assert len(landed_df.inputFiles()) > 4


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_landing_reads_large_and_small_files_from_disk(spark, store, tmp_path, quoting):
    records = generate_edge_case_records(60_000)
    export_dir = tmp_path / "in box" / "day+1 é"
    export_dir.mkdir(parents=True)
    header = ["id", "a", "b"]
    (export_dir / "notes.csv").write_bytes(
        (BOM + to_csv_text(header, records, quoting=quoting)).encode()
    )
    (export_dir / "shop_notes.csv").write_text("b,id\nsmall,file\n")
    summary_df = land(read_exports(spark, str(export_dir.parent)), store)
    assert collect_sorted_rows(summary_df) == [("shop_notes", 2, 60_001, 3, 1)]
    expected = [(*record, "day+1 é/notes.csv") for record in records]
    expected.append(("file", None, "small", "day+1 é/shop_notes.csv"))
    landed_df = store.read("shop_notes").select(*header, "_source_file")
    assert collect_sorted_rows(landed_df) == sort_rows(expected)


def test_landing_handles_blank_lines_multiline_headers_and_header_only_files(
    spark, store, tmp_path
):
    records = generate_edge_case_records(40)
    export_dir = tmp_path / "exports"
    header = ["id", "a long\nname", "b"]
    row = ("last", "no line", "end")
    export_dir.mkdir()
    text = f"{BOM}\r\n\n{to_csv_text(header, records)}\n\n{','.join(row)}"
    (export_dir / "notes.csv").write_bytes(text.encode())
    (export_dir / "unsent.csv").write_text(
        "a header without a record or a line end " * 2
    )
    summary_df = land(read_exports(spark, str(export_dir)), store)
    assert collect_sorted_rows(summary_df) == [
        ("shop_notes", 1, 41, 3, 0),
        ("shop_unsent", 1, 0, 1, 0),
    ]
    assert collect_sorted_rows(
        store.read("shop_notes").drop("_source_file")
    ) == sort_rows([*records, row])


def test_landing_unions_files_by_column_name(store, table):
    files = [
        ("1/shop_sellers_dataset.csv", 'id,city\n1,"NA"\n\n2\n2\n'),
        ("2/sellers.csv", "zip,id\n007,3"),
        ("2/readme.txt", "id\n4"),
    ]
    assert collect_sorted_rows(land(table(EXPORTS_SCHEMA, files), store)) == [
        ("shop_sellers", 2, 4, 3, 7)
    ]
    assert collect_sorted_rows(
        store.read("shop_sellers").select("id", "city", "zip")
    ) == [
        ("1", None, None),
        ("2", None, None),
        ("2", None, None),
        ("3", None, "007"),
    ]


def test_landing_overwrites_table_unless_record_has_extra_fields(store, table):
    for content in ("id,city\n1,x\n", "id\n2\n"):
        land(table(EXPORTS_SCHEMA, [("a/sellers.csv", content)]), store)
    with pytest.raises(
        PySparkException, match="b/sellers.csv has 2 fields, its header 1: 4,x"
    ):
        land(table(EXPORTS_SCHEMA, [("b/sellers.csv", "id\n3\n4,x\n")]), store)
    assert collect_sorted_rows(store.read("shop_sellers")) == [("2", "a/sellers.csv")]


def test_dataset_setting_prefixes_table_names_and_object_keys(
    spark, store, table, configure, tmp_path
):
    configure({DATASET_SETTING: "mall"})
    sellers_file = (
        "mall_sellers.csv",
        "seller_state,seller_city,seller_id\nWT,west town,s1\n",
    )
    exports_df = table(
        EXPORTS_SCHEMA, [sellers_file, ("products.csv", "product_id\np1\n")]
    )
    assert [row[0] for row in collect_sorted_rows(land(exports_df, store))] == [
        "mall_products",
        "mall_sellers",
    ]
    raw_zone.upload(exports_df, str(tmp_path))
    assert Path(tmp_path, "raw/mall/products/products.csv").exists()
    staging = Staging.open(spark, store.root)
    assert collect_sorted_rows(staging[SELLERS]) == [
        ("s1", "west town", "WT", "mall_sellers.csv")
    ]
    assert collect_sorted_rows(staging[PRODUCTS]) == [
        ("p1", None, None, "products.csv")
    ]
    with pytest.raises(SourceError, match="no table mall_orders"):
        Staging.open(spark, store.root, verify=True)


def test_ambiguous_headers_get_unique_stable_column_names():
    columns = column_names(["id", "ID", "", "_source_file"])
    assert columns["id"] == "id"
    assert len({name.lower() for name in columns.values()} - {"", "_source_file"}) == 4
    assert column_names(["ID"], stored=list(columns.values())) == {"ID": columns["ID"]}


def test_landing_and_upload_require_csv_file(store, table, tmp_path):
    non_csv_df = table(EXPORTS_SCHEMA, [("a/readme.txt", "id\n1")])
    with pytest.raises(SourceError, match="no CSV file"):
        land(non_csv_df, store)
    with pytest.raises(SourceError, match="no CSV file"):
        raw_zone.upload(non_csv_df, str(tmp_path))


def test_upload_stores_exact_bytes_and_overwrites(table, tmp_path):
    for content in ("an older and longer version", f"{BOM}id\r\né"):
        exports_df = table(
            EXPORTS_SCHEMA, [("day 1/shop_sellers_dataset.csv", content)]
        )
        receipts_df = raw_zone.upload(exports_df, str(tmp_path))
    object_path = tmp_path / "raw/shop/shop_sellers/day 1/shop_sellers_dataset.csv"
    assert (
        list(object_path.parent.iterdir()) == [object_path]
        and object_path.read_bytes() == content.encode()
    )
    assert collect_sorted_rows(raw_zone.summarise_receipts(receipts_df)) == [
        ("shop_sellers", 1, 9, 1)
    ]


def test_upload_rejects_missing_target_and_path_traversal(table, tmp_path):
    exports_df = table(EXPORTS_SCHEMA, [("../../../../sellers.csv", "id")])
    with pytest.raises(SettingsError):
        raw_zone.upload(exports_df, None)
    with pytest.raises(PySparkException, match="outside the raw zone"):
        raw_zone.upload(exports_df, str(tmp_path / "zone"))


def test_size_mismatch_error_includes_object_key_and_both_sizes(table):
    receipts_df = table(
        "object_key string, local_bytes int, stored_bytes int", [("raw/a.csv", 9, 4)]
    )
    with pytest.raises(CheckFailed, match="raw/a.csv has 9 bytes, but 4 were stored"):
        raw_zone.verified(receipts_df)


def test_reconciliation_detects_missing_unexpected_and_truncated_objects(
    spark, tmp_path
):
    export_dir = tmp_path / "exports"
    raw_zone_dir = tmp_path / "zone"
    export_dir.mkdir()
    for name in ("kept", "cut"):
        (export_dir / f"{name}.csv").write_text("id\n1\n")
    raw_zone.upload(read_exports(spark, str(export_dir)), str(raw_zone_dir))
    (export_dir / "new.csv").write_text("id\n")
    Path(raw_zone_dir, "raw/shop/cut/cut.csv").write_text("id")
    Path(raw_zone_dir, "raw/shop/cut/old.csv").write_text("id")
    objects_df = raw_zone.list_objects(spark, str(raw_zone_dir))
    assert collect_sorted_rows(
        raw_zone.reconcile_objects(read_exports(spark, str(export_dir)), objects_df)
    ) == [
        ("raw/shop/cut/cut.csv", 5, 2, "size_mismatch"),
        ("raw/shop/cut/old.csv", None, 2, "unexpected"),
        ("raw/shop/kept/kept.csv", 5, 5, "ok"),
        ("raw/shop/new/new.csv", 3, None, "missing"),
    ]


def test_all_jobs_treat_large_csv_with_unescaped_quotes_as_one_file(spark, tmp_path):
    comments = ['a 12" pipe', *['"two\r\nlines, ""quoted"""'] * 999]
    lines = [f"r{n},o1,5,,{comments[n % 1000]}" for n in range(100_000)]
    content = "\n".join([",".join(REVIEWS.columns), *lines])
    export_dir = tmp_path / "exports"
    raw_zone_dir = tmp_path / "zone"
    export_dir.mkdir()
    for name in ("order_reviews", "orders"):
        Path(export_dir, f"{name}.csv").write_bytes(content.encode())

    size, input_path = len(content), str(export_dir)
    assert size > 3 * 2**20
    summary_df = queries.raw_zone_upload(spark, input_path, str(raw_zone_dir))
    assert collect_sorted_rows(summary_df) == [
        ("order_reviews", 1, size, 1),
        ("orders", 1, size, 1),
    ]
    assert (
        Path(raw_zone_dir, "raw/shop/orders/orders.csv").read_bytes()
        == content.encode()
    )
    reconciled_df = raw_zone_reconciliation(spark, input_path, str(raw_zone_dir)).drop(
        "object_key"
    )
    assert collect_sorted_rows(reconciled_df) == [(size, size, "ok")] * 2
    assert collect_sorted_rows(
        export_header_check(spark, input_path).select("file_path")
    ) == [("orders.csv",)]
    _, *parsed_records = csv.reader(io.StringIO(content, newline=""))
    expected = [tuple(field or None for field in record) for record in parsed_records]
    landed_df = queries.land_review_records(spark, input_path).drop("source_file")
    assert collect_sorted_rows(landed_df) == sorted(expected)


def test_empty_and_hidden_files_are_not_skipped(spark, tmp_path):
    files = {
        "orders.csv": "",
        "_extra.csv": "a\n1",
        "_late/sellers.csv": "a\n2",
        ".x/.y.csv": "a",
    }
    for name, content in files.items():
        Path(tmp_path, name).parent.mkdir(exist_ok=True)
        Path(tmp_path, name).write_text(content)
    assert collect_sorted_rows(queries.land_csv_exports(spark, str(tmp_path))) == [
        ("shop_.y", 1, 0, 1, 0),
        ("shop__extra", 1, 1, 1, 0),
        ("shop_orders", 1, 0, 0, 0),
        ("shop_sellers", 1, 1, 1, 0),
    ]
    assert collect_sorted_rows(queries.raw_zone_upload(spark, str(tmp_path))) == [
        (".y", 1, 1, 1),
        ("_extra", 1, 3, 1),
        ("orders", 1, 0, 1),
        ("sellers", 1, 3, 1),
    ]
    header_check_df = export_header_check(spark, str(tmp_path)).select(
        "file_path", "passed"
    )
    assert collect_sorted_rows(header_check_df) == [
        ("_late/sellers.csv", False),
        ("orders.csv", False),
    ]


def test_invalid_utf8_error_includes_file_name(spark, tmp_path):
    Path(tmp_path, "sellers.csv").write_bytes("city\nSão Brás".encode("latin-1"))
    with pytest.raises(PySparkException, match="sellers.csv cannot be read"):
        queries.land_csv_exports(spark, str(tmp_path))


def test_item_arrival_month_is_derived_from_export_directory(spark, store, tmp_path):
    def land_and_collect_delays(subdir: str, tables: dict) -> list[tuple]:
        write_exports(tmp_path / "exports" / subdir, tables)
        queries.land_csv_exports(spark, str(tmp_path / "exports"), store.root)
        return collect_sorted_rows(item_arrival_delay(spark, store.root))

    write_exports(tmp_path / "exports/2017-06-30", {"raw_order_items": [item("o2")]})
    assert land_and_collect_delays("2017-04-30", build_small_shop()) == [
        (0, 2, 1),
        (1, 1, 2),
    ]
    with pytest.raises(
        SourceError, match="resent/shop_order_items_dataset.csv is not in a folder"
    ):
        land_and_collect_delays("resent", {"raw_order_items": [item("o2")]})
