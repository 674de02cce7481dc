"""Validate weather deliveries (JSON documents of parallel hourly arrays) and flatten them to rows.

A delivery is ``(file_name, received_at, body)``. The same file can be redelivered, and files
overlap because each covers a week of history and a week of forecast.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.casts import DATE_PATTERN
from starmart.operators.frames import with_columns_no_inline, named_columns, spread
from starmart.operators.ranking import first_per_key, desc_nulls_last
from starmart.sources.files import (
    file_content,
    is_table,
    list_files,
    stream_files,
    resolve_files_location,
)

DELIVERIES_TABLE = "weather_files.parquet"
DELIVERIES_SCHEMA = "file_name string, received_at timestamp_ntz, body string"
DELIVERY_KEY = ("file_name", "received_at")

# Maps each measure column of the hourly table to its array in the JSON document.
MEASURES = {
    "temperature_c": "temperature_2m",
    "humidity_pct": "relative_humidity_2m",
    "precipitation_mm": "precipitation",
}
DOCUMENT_SCHEMA = """struct<latitude: double, longitude: double, hourly: struct<
    time: array<string>, temperature_2m: array<double>, relative_humidity_2m: array<double>,
    precipitation: array<double>>>"""

VALID = "sound"
HOUR_KEY = ("observed_at", "site")
LATEST_LOAD_ORDER = desc_nulls_last("loaded_at", "source_file", "entry_index")

_FILE_NAME_PATTERN = r"^weather_([a-z0-9]+)_(?!0000)([0-9]{8}T[0-9]{6})Z\.json\z"
_HOUR_PATTERN = DATE_PATTERN + "T[0-9]{2}:[0-9]{2}"
_SEGMENT_HOURS = 24


def read_deliveries(
    spark: SparkSession, location: str, stream: bool = False
) -> DataFrame:
    """Read deliveries from a ``.parquet`` table or a folder of JSON files.

    JSON files are only listed, with their modification time as ``received_at``. :func:`documents`
    later opens those that have not been filtered out.
    """
    if is_table(location):
        reader = spark.readStream if stream else spark.read
        return reader.schema(DELIVERIES_SCHEMA).parquet(location)
    return (stream_files if stream else list_files)(
        spark, location, ".json"
    ).selectExpr(
        "substring_index(file_path, '/', -1) AS file_name",
        "modified_at AS received_at",
        "folder_uri",
        "file_path",
    )


def read_deliveries_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read deliveries from a folder containing either Parquet tables or JSON files."""
    return read_deliveries(
        spark, resolve_files_location(spark, folder, DELIVERIES_TABLE)
    )


def with_file_name_metadata(deliveries_df: DataFrame) -> DataFrame:
    """Add ``site`` and ``fetched_at`` from the file name; malformed names get a null timestamp."""
    timestamp = f"regexp_extract(file_name, r'{_FILE_NAME_PATTERN}', 2)"
    iso_timestamp = f"regexp_replace({timestamp}, '(....)(..)(..)T(..)(..)(..)', '$1-$2-$3 $4:$5:$6')"
    return deliveries_df.selectExpr(
        "*",
        f"regexp_extract(file_name, r'{_FILE_NAME_PATTERN}', 1) AS site",
        f"try_cast({iso_timestamp} AS timestamp_ntz) AS fetched_at",
    )


def _with_parsed_document(deliveries_df: DataFrame) -> DataFrame:
    """Parse the body into ``_document``, which is null unless the whole body matches the schema.

    The parser ignores anything after the first JSON value, so the body is wrapped in an envelope
    to check that it contains exactly one value.
    """
    envelope = F.from_json(
        F.expr("""'{"documents": [' || body || '], "closed": true}'"""),
        f"documents array<{DOCUMENT_SCHEMA}>, closed boolean, unparsed string",
        {
            "columnNameOfCorruptRecord": "unparsed",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    is_fully_parsed = (
        "_parsed.unparsed IS NULL AND _parsed.closed AND size(_parsed.documents) = 1"
    )
    return with_columns_no_inline(deliveries_df, _parsed=envelope).selectExpr(
        "* EXCEPT (_parsed)",
        f"IF({is_fully_parsed}, _parsed.documents[0], NULL) AS _document",
    )


def documents(deliveries_df: DataFrame) -> DataFrame:
    """Parse and validate deliveries, adding ``verdict``, coordinates, ``hours`` and measure arrays."""
    if "body" not in deliveries_df.columns:
        deliveries_df = deliveries_df.select(
            *DELIVERY_KEY, file_content().cast("string").alias("body")
        )
    parsed_df = _with_parsed_document(
        with_file_name_metadata(deliveries_df)
    ).selectExpr(
        "* EXCEPT (_document)",
        "_document.latitude",
        "_document.longitude",
        *(
            f"_document.hourly.{array} AS {column}"
            for column, array in MEASURES.items()
        ),
        "_document.hourly.time AS _times",
    )
    with_hours_df = with_columns_no_inline(
        parsed_df,
        hours="try_cast(_times AS array<timestamp_ntz>)",
        _well_formed=rf"array_join(_times, ';', '') || ';' RLIKE r'^(?:{_HOUR_PATTERN};)*+\z'",
    )
    required_columns = ("latitude", "longitude", "hours", *MEASURES)
    has_missing_field = " OR ".join(f"{column} IS NULL" for column in required_columns)
    has_length_mismatch = " OR ".join(
        f"size({measure}) <> size(hours)" for measure in MEASURES
    )
    has_invalid_time = "(NOT _well_formed OR exists(hours, hour -> hour IS NULL))"
    # The schema coerces any JSON value to a string, so recheck the JSON types of invalid times.
    has_non_string_time = """exists(try_variant_get(try_parse_json(body), '$.hourly.time', 'array<variant>'),
        time -> schema_of_variant(time) NOT IN ('STRING', 'VOID'))"""
    verdict = f"""
        CASE WHEN fetched_at IS NULL THEN 'bad_name'
             WHEN {has_missing_field} OR ({has_invalid_time} AND {has_non_string_time}) THEN 'bad_document'
             WHEN {has_length_mismatch} THEN 'uneven'
             WHEN size(hours) = 0 THEN 'empty'
             WHEN {has_invalid_time} THEN 'bad_time'
             ELSE '{VALID}' END"""
    return with_hours_df.selectExpr(
        "* EXCEPT (_times, _well_formed)", f"{verdict} AS verdict"
    )


def sound(documents_df: DataFrame) -> DataFrame:
    """Keep the valid rows from :func:`documents`, dropping the raw body and the verdict."""
    return documents_df.filter(f"verdict = '{VALID}'").drop("body", "verdict")


def get_latest_per_file(documents_df: DataFrame) -> DataFrame:
    """Return the most recently received document for each file."""
    return first_per_key(documents_df, ["file_name"], desc_nulls_last("received_at"))


def get_latest_valid_loads(deliveries_df: DataFrame) -> DataFrame:
    """Return each file's latest valid document. These make up the hourly table."""
    return get_latest_per_file(sound(documents(spread(deliveries_df))))


def explode_hourly_rows(documents_df: DataFrame, first_index: str = "0") -> DataFrame:
    """Explode valid documents into one row per array index, using the hourly table's schema."""
    entries = (
        f"posexplode(arrays_zip(hours, {', '.join(MEASURES)})) AS (_position, _entry)"
    )
    return documents_df.selectExpr("*", entries).selectExpr(
        "file_name AS source_file",
        f"{first_index} + _position AS entry_index",
        "site",
        "_entry.hours AS observed_at",
        *(f"_entry.{measure}" for measure in MEASURES),
        "latitude",
        "longitude",
        "received_at AS loaded_at",
    )


def get_latest_per_hour(hourly_df: DataFrame) -> DataFrame:
    """Return the latest loaded row per site and hour. Nulls are not filled from older rows."""
    return first_per_key(hourly_df, HOUR_KEY, LATEST_LOAD_ORDER)


def get_candidate_hourly_rows(documents_df: DataFrame) -> DataFrame:
    """Return the hourly rows that could be the latest for their site and hour.

    Documents are split into 24-hour segments. A segment is superseded by a later one with exactly
    the same hours, so most overlap is deduplicated before exploding, on 1/24 of the rows.
    """
    arrays = ["hours", *MEASURES]
    segment_starts = (
        f"explode(sequence(0, size(hours) - 1, {_SEGMENT_HOURS})) AS _start"
    )
    segments_df = documents_df.selectExpr("*", segment_starts).selectExpr(
        f"* EXCEPT ({', '.join(arrays)})",
        *(
            f"slice({array}, _start + 1, {_SEGMENT_HOURS}) AS {array}"
            for array in arrays
        ),
    )
    order = desc_nulls_last("received_at", "file_name", "_start")
    return explode_hourly_rows(
        first_per_key(segments_df, ["site", "hours"], order), first_index="_start"
    )


def latest_readings(deliveries_df: DataFrame) -> DataFrame:
    """Return the result of :func:`get_latest_per_hour` as if all deliveries had been loaded."""
    return get_latest_per_hour(
        get_candidate_hourly_rows(get_latest_valid_loads(deliveries_df))
    )


def audit(deliveries_df: DataFrame) -> DataFrame:
    """Return each distinct delivery's verdict, with entry, hour and null counts for valid ones."""
    metrics = {
        "entry_count": "size(hours)",
        "distinct_hours": "size(array_distinct(hours))",
        "null_temperature": "size(hours) - size(array_compact(temperature_c))",
        "null_humidity": "size(hours) - size(array_compact(humidity_pct))",
        "null_precipitation": "size(hours) - size(array_compact(precipitation_mm))",
    }
    metrics_if_valid = {
        name: f"IF(verdict = '{VALID}', {expr}, NULL)" for name, expr in metrics.items()
    }
    documents_df = documents(spread(deliveries_df))
    return documents_df.select(
        *DELIVERY_KEY, "verdict", *named_columns(**metrics_if_valid)
    ).distinct()


def find_missed_fetches(deliveries_df: DataFrame) -> DataFrame:
    """Find each site's gaps: runs of UTC days with no valid file, between days that have one."""
    fetch_days_df = sound(documents(spread(deliveries_df))).selectExpr(
        "site", "date(fetched_at) AS day"
    )
    return (
        fetch_days_df.distinct()
        .selectExpr(
            "*", "lag(day) OVER (PARTITION BY site ORDER BY day) + 1 AS first_missed"
        )
        .filter("first_missed < day")
        .selectExpr(
            "site",
            "first_missed",
            "day - 1 AS last_missed",
            "datediff(day, first_missed) AS missed_days",
        )
    )
