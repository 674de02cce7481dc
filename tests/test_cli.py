"""End-to-end CLI tests using files on disk."""

import pyarrow.parquet as pq
import pytest

from starmart.cli import main, discover_queries
from starmart.sources.store import TableStore
from tests.support import (
    item,
    collect_sorted_rows,
    build_small_shop,
    build_weather_body,
    write_exports,
)


@pytest.fixture
def starmart(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_list_shows_every_query_with_description(starmart, capsys):
    assert starmart("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_failed_check_exits_1_but_leaves_warehouse_queryable(
    starmart, tmp_path, capsys
):
    tables = build_small_shop(raw_order_items=[item("o1", price="19.995")])
    exports = write_exports(tmp_path / "exports", tables)
    assert starmart("warehouse", "--root", tmp_path, "--exports", exports) == 1
    assert starmart("history", "--root", tmp_path) == 0
    assert "check_name=item_price, expected=19.995000" in capsys.readouterr().out

    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "top"
    assert (
        starmart(
            "query", "top_categories_per_year", warehouse_dir, "--output", output_dir
        )
        == 0
    )
    assert pq.read_table(output_dir).to_pylist() == [
        {"year": 2017, "category": "candles", "sales": 20, "position": 1}
    ]


def test_exit_codes_for_missing_settings_and_strict_queries(
    starmart, messy_tables, caplog
):
    assert starmart("upload") == 2
    assert starmart("query", "staging_cast_audit", messy_tables, "strict=false") == 0
    assert starmart("query", "staging_cast_audit", messy_tables, "strict=true") == 1
    assert "location is not set" in caplog.text and "unreadable values" in caplog.text


def test_uploads_and_weather_loads_can_be_queried(starmart, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    raw_zone = tmp_path / "zone"
    write_exports(input_dir, build_small_shop())
    (input_dir / "weather_bay_20171002T000000Z.json").write_text(
        build_weather_body(["2017-10-02T00:00"])
    )
    assert (
        starmart(
            "upload", "--root", tmp_path, "--exports", input_dir, "--raw-zone", raw_zone
        )
        == 0
    )
    assert (
        starmart("query", "raw_zone_reconciliation", input_dir, f"zone={raw_zone}") == 0
    )
    assert capsys.readouterr().out.count("|ok ") == 7

    assert starmart("weather", "--root", tmp_path, "--deliveries", input_dir) == 0
    for folder in (input_dir, tmp_path / "weather"):
        assert starmart("query", "weather_daily_summary", folder) == 0
        assert "|bay |2017-10-02|1 " in capsys.readouterr().out


def test_increment_and_reload_pick_up_newly_landed_exports(spark, starmart, tmp_path):
    def land_exports(export_date: str, tables: dict) -> None:
        write_exports(tmp_path / "exports" / export_date, tables)
        starmart(
            "query",
            "land_csv_exports",
            tmp_path / "exports",
            f"target={tmp_path}/staging",
        )

    land_exports("2017-03-31", build_small_shop(raw_order_items=[item("o1")]))
    assert starmart("increment", "--root", tmp_path) == 0
    land_exports("2017-04-30", {"raw_order_items": [item("o2")]})
    assert starmart("increment", "--root", tmp_path, "--since", "2017-04") == 0
    assert starmart("reload", "--root", tmp_path, 201704) == 0
    store = TableStore(spark, str(tmp_path / "increments"))
    facts_df = store.read("item_facts").select("order_id", "month_key")
    assert collect_sorted_rows(facts_df) == [("o1", 201703), ("o2", 201704)]
