"""Test that exports are archived, validated and loaded into staging from the archived copies."""

from pathlib import Path

import pytest

from starmart.jobs.intake import HEADER_CHECK_RESULTS, IngestionJob, profile_staging
from starmart.settings import DATASET_SETTING, Settings
from starmart.sources.exports import EXPORTS_SCHEMA
from tests.support import get_final_plan, collect_sorted_rows

SELLER_RECORDS = 's1,"são\r\njoão",NA\r\ns2,12" pipe,XX\r\ns2,,XX'
FILES = {
    "_late/sellers.csv": "\ufeffseller_id,seller_city,seller_state\r\n"
    + SELLER_RECORDS,
    "2018-01/orders.csv": "",
    "2018-01/odd notes+.csv": '\n"it\'s\nhere"\nab\n',
}


@pytest.fixture
def settings(tmp_path, configure):
    configure({DATASET_SETTING: "bazaar"})
    for path, text in FILES.items():
        file = tmp_path / "exports" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())
    exports = str(tmp_path / "exports")
    raw_zone = str(tmp_path / "zone")
    return Settings(
        str(tmp_path), exports, raw_zone=raw_zone, raw_prefix="in box/", retry_seconds=0
    )


def test_ingestion_archives_validates_and_loads_files_and_purges_previous_load(
    spark, settings
):
    job = IngestionJob(spark, settings)
    first_run = job.run()
    second_run = job.run()
    size_bytes = len(SELLER_RECORDS.encode())
    assert second_run.succeeded and collect_sorted_rows(
        first_run.report
    ) == collect_sorted_rows(second_run.report)
    assert collect_sorted_rows(second_run.report) == [
        ("bazaar_odd notes+", "it's\nhere", 3, 1, 1, 0, 1, 2),
        ("bazaar_sellers", "seller_city", size_bytes, 3, 3, 1, 2, 17),
        ("bazaar_sellers", "seller_id", size_bytes, 3, 3, 0, 2, 6),
        ("bazaar_sellers", "seller_state", size_bytes, 3, 3, 1, 1, 4),
    ]
    for path, text in FILES.items():
        archived_file = Path(settings.raw_zone, "in box", Path(path).stem, path)
        assert archived_file.read_bytes() == text.encode()
    header_results = dict(
        collect_sorted_rows(
            job.staging.read(HEADER_CHECK_RESULTS).select("file_path", "passed")
        )
    )
    assert header_results == {path: "orders" not in path for path in FILES}


def test_data_from_another_job_instance_is_retained_and_reported(
    spark, settings, caplog
):
    IngestionJob(spark, settings).run()
    report_df = (
        IngestionJob(spark, settings)
        .run()
        .report.filter("table_name = 'bazaar_sellers'")
    )
    assert set(collect_sorted_rows(report_df.select("row_count", "retained_rows"))) == {
        (3, 6)
    }
    assert "another run wrote it" in caplog.text


def test_strict_ingestion_loads_nothing_after_failed_header_check(spark, settings):
    job = IngestionJob(spark, settings)
    run = job.run(strict=True)
    assert "2018-01/orders.csv" in run.failure
    assert [attempt["step"] for attempt in run.attempts] == ["archive", "headers"]
    assert job.staging.latest_version() == 0


def test_profile_staging_does_not_expand_rows_per_column(store, table):
    rows = [("a", "a", None), ("a", "A", None), ("b", None, None)]
    with store.transaction() as txn:
        txn.replace(
            "shop_notes", table("place string, value string, blank string", rows)
        )
    exports_df = table(
        EXPORTS_SCHEMA, [("notes.csv", "place,value,blank\na,a,\na,A,\nb,,\n")]
    )
    profile_df = profile_staging(store.snapshot(), ["shop_notes"], exports_df)
    assert "Expand" not in get_final_plan(profile_df)
    assert collect_sorted_rows(profile_df) == [
        ("shop_notes", "blank", 14, 3, 3, 3, 0, 0),
        ("shop_notes", "place", 14, 3, 3, 0, 2, 3),
        ("shop_notes", "value", 14, 3, 3, 1, 2, 2),
    ]
