"""Tests that each weather file overwrites only its own rows. Malformed documents are synthetic."""

from datetime import datetime

import pytest

from starmart.errors import SourceError
from starmart.jobs import weather
from starmart.sources.weather import (
    DELIVERIES_SCHEMA,
    read_deliveries_from_folder,
    latest_readings,
)
from tests.support import collect_sorted_rows, corrupt_table_files, build_weather_body

MONDAY = "weather_bay_20171002T060000Z.json"
TUESDAY = "weather_bay_20171003T060000Z.json"


def build_weather_file_row(
    file_name: str, received_hour: int, *temperatures: float
) -> tuple:
    hours = [f"2017-10-02T{hour:02}:00" for hour in range(len(temperatures))]
    return (
        file_name,
        datetime(2017, 10, 4, received_hour),
        build_weather_body(hours, temperatures),
    )


def truncate_body(row: tuple) -> tuple:
    return (*row[:2], row[2][:-5])


def collect_temperatures(hourly_df) -> list[tuple]:
    return collect_sorted_rows(hourly_df.select("source_file", "temperature_c"))


@pytest.fixture
def load(store, table):
    return lambda *rows: collect_temperatures(
        weather.load_all(table(DELIVERIES_SCHEMA, rows), store)
    )


def test_redelivered_file_replaces_all_its_rows(load, store):
    initial_files = [
        build_weather_file_row(MONDAY, 1, 10, 11),
        build_weather_file_row(TUESDAY, 2, 20, 21),
    ]
    assert load(*initial_files, *initial_files) == [
        (MONDAY, 10),
        (MONDAY, 11),
        (TUESDAY, 20),
        (TUESDAY, 21),
    ]
    expected = [(MONDAY, 15), (TUESDAY, 20), (TUESDAY, 21)]
    assert load(build_weather_file_row(MONDAY, 3, 15)) == expected
    assert load(*initial_files) == expected
    assert collect_temperatures(weather.get_latest_readings(store)) == [
        (MONDAY, 15),
        (TUESDAY, 21),
    ]


def test_invalid_files_are_quarantined_in_full_exactly_once(load, store):
    length_mismatch = (
        MONDAY,
        datetime(2017, 10, 5),
        build_weather_body(["2017-10-02T00:00"], [1, 2]),
    )
    malformed = truncate_body(build_weather_file_row(MONDAY, 2, 99))
    assert load(build_weather_file_row(MONDAY, 1, 10), malformed, malformed) == [
        (MONDAY, 10)
    ]
    assert load(malformed, length_mismatch) == [(MONDAY, 10)]
    quarantine_df = store.read(weather.QUARANTINE_TABLE).select("verdict", "body")
    assert collect_sorted_rows(quarantine_df) == [
        ("bad_document", malformed[2]),
        ("uneven", length_mismatch[2]),
    ]


def test_malformed_latest_file_does_not_fall_back_to_older_file(load, store, table):
    hill_file = "weather_hill_20171001T060000Z.json"
    load(build_weather_file_row(MONDAY, 1, 10))
    files = [
        build_weather_file_row(MONDAY, 5, 11),
        truncate_body(build_weather_file_row(TUESDAY, 2, 20)),
        build_weather_file_row(hill_file, 1, 5),
    ]
    assert collect_temperatures(
        weather.load_newest(table(DELIVERIES_SCHEMA, files), store)
    ) == [(hill_file, 5)]
    assert collect_temperatures(store.read(weather.HOURLY_TABLE)) == [
        (MONDAY, 10),
        (hill_file, 5),
    ]
    assert collect_sorted_rows(store.read(weather.STALE_SITES_TABLE)) == [
        ("bay", TUESDAY)
    ]


def test_daily_job_raises_without_input_files(store, table):
    with pytest.raises(SourceError, match="no weather file"):
        weather.load_newest(table(DELIVERIES_SCHEMA, []), store)


def test_latest_readings_match_view_on_loaded_table(spark, store, messy_tables):
    deliveries = read_deliveries_from_folder(spark, messy_tables)
    weather.load_all(deliveries, store)
    assert collect_sorted_rows(latest_readings(deliveries)) == collect_sorted_rows(
        weather.get_latest_readings(store)
    )


def test_daily_job_and_redelivery_skip_unaffected_partitions(load, store, table):
    historical_files = [
        f"weather_bay_201709{day:02}T060000Z.json" for day in range(1, 21)
    ]
    load(
        *(
            build_weather_file_row(file_name, 1, 5)
            for file_name in [*historical_files, MONDAY]
        )
    )
    corrupted_files = corrupt_table_files(
        store.snapshot(), weather.HOURLY_TABLE, sparing="20171002"
    )
    for file_name, temperature in ((MONDAY, 11), (TUESDAY, 20)):
        loaded_df = weather.load_newest(
            table(
                DELIVERIES_SCHEMA, [build_weather_file_row(file_name, 2, temperature)]
            ),
            store,
        )
        assert collect_temperatures(loaded_df) == [(file_name, temperature)]
    assert len(corrupted_files) == 20 and corrupted_files < set(
        store.snapshot().files(weather.HOURLY_TABLE)
    )


def test_reads_only_latest_files_and_quarantines_empty_file(spark, store, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for file_name, body in {
        MONDAY: build_weather_file_row(MONDAY, 1, 10)[2],
        TUESDAY: "",
    }.items():
        (inbox / file_name).write_text(body)
    deliveries = read_deliveries_from_folder(spark, str(inbox))
    (inbox / MONDAY).unlink()
    assert collect_temperatures(weather.load_newest(deliveries, store)) == []
    assert collect_sorted_rows(
        store.read(weather.QUARANTINE_TABLE).select("file_name", "body")
    ) == [(TUESDAY, "")]
    assert collect_sorted_rows(store.read(weather.STALE_SITES_TABLE)) == [
        ("bay", TUESDAY)
    ]
