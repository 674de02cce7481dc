"""The raw zone: unmodified copies of the CSV exports in an object store, organised by table."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.errors import CheckFailed, SettingsError, SourceError
from starmart.filesystem import FileSystem
from starmart.operators.frames import named_columns, spread
from starmart.scratch import materialize
from starmart.settings import dataset_name
from starmart.sources.exports import select_csv_files
from starmart.sources.files import (
    repartition_by_size,
    is_table,
    list_files,
    open_folder,
)
from starmart.tasks import Batches, Columns, iter_rows, map_batches

LISTING_SCHEMA = "object_key string, size_bytes bigint"

_RECEIPT_SCHEMA = (
    "table_name string, object_key string, local_bytes bigint, stored_bytes bigint"
)
_COPY_BUFFER_BYTES = 4 * 2**20


def _key_prefix(spark: SparkSession, prefix: str | None) -> str:
    return (prefix or "").strip("/") or f"raw/{dataset_name(spark)}"


def _with_object_metadata(exports_df: DataFrame, prefix: str | None) -> DataFrame:
    """Return the CSV files with their table name, target object key and source size."""
    key = F.concat_ws(
        "/", F.lit(_key_prefix(exports_df.sparkSession, prefix)), "stem", "file_path"
    )
    objects_df = select_csv_files(exports_df).withColumn("object_key", key)
    return objects_df.withColumnsRenamed(
        {"stem": "table_name", "size_bytes": "local_bytes"}
    )


def upload(
    exports_df: DataFrame, target: str | None, prefix: str | None = None
) -> DataFrame:
    """Upload the CSV files to ``target`` from the executors and return a verified receipt per file.

    Physical files are streamed, so they can be any size, and each copy must match the size in the
    source listing. Each object is written under a hidden temporary name and then renamed, so a
    failed or retried task leaves no truncated object. Uploading again overwrites existing objects.
    """
    if not target:
        raise SettingsError("the raw zone needs a target location")
    target_uri = FileSystem(exports_df.sparkSession, target).arrow_uri(target)

    def upload_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            sizes = [
                _upload_file(file, target_uri) for file in iter_rows(iter([batch]))
            ]
            yield dict(
                zip(batch.column_names, batch.columns, strict=True), stored_bytes=sizes
            )

    receipts_df = map_batches(
        spread(_with_object_metadata(exports_df, prefix)),
        upload_batches,
        _RECEIPT_SCHEMA,
    )
    return verified(materialize(receipts_df))


def copies(receipts_df: DataFrame, target: str, prefix: str | None = None) -> DataFrame:
    """List the objects written by :func:`upload` as exports, with their original ``file_path``."""
    spark = receipts_df.sparkSession
    prefix = _key_prefix(spark, prefix)
    tables_uri = FileSystem(spark, target).arrow_uri(f"{target}/{prefix}")
    table_folder = F.expr("replace(url_encode(table_name), '+', '%20')")
    listing_df = receipts_df.select(
        *named_columns(
            file_path=f"substr(object_key, {len(prefix)} + length('/' || table_name || '/') + 1)",
            size_bytes="stored_bytes",
            folder_uri=F.concat_ws("/", F.lit(tables_uri), table_folder),
        )
    )
    return repartition_by_size(listing_df)


def _upload_file(file: dict, target_uri: str) -> int:
    target_fs = open_folder(target_uri)
    key = file["object_key"]
    if ".." in key.split("/"):
        raise ValueError(f"{key} would lie outside the raw zone")
    parent = key.rpartition("/")[0]
    temp_key = f"{parent}/.{uuid4().hex}"
    target_fs.create_dir(parent)
    with target_fs.open_output_stream(temp_key) as dst:
        if "content" in file:
            dst.write(file["content"].encode())
        else:
            with open_folder(file["folder_uri"]).open_input_stream(
                file["file_path"]
            ) as src:
                while chunk := src.read(_COPY_BUFFER_BYTES):
                    dst.write(chunk)
    target_fs.move(temp_key, key)
    return target_fs.get_file_info(key).size


def verified(receipts_df: DataFrame) -> DataFrame:
    """Return the upload receipts, raising if there are none or source and stored sizes differ."""
    mismatch_expr = "struct(object_key, local_bytes, stored_bytes)"
    object_count, first_mismatch = receipts_df.selectExpr(
        "count(*)",
        f"min({mismatch_expr}) FILTER (WHERE NOT local_bytes <=> stored_bytes)",
    ).first()
    if not object_count:
        raise SourceError("there is no CSV file to upload")
    if first_mismatch:
        key, local_bytes, stored_bytes = first_mismatch
        raise CheckFailed(
            f"{key} has {local_bytes} bytes, but {stored_bytes} were stored"
        )
    return receipts_df


def summarise_receipts(receipts_df: DataFrame) -> DataFrame:
    """Return the object count, total bytes and number of size-verified objects for each table."""
    return receipts_df.groupBy("table_name").agg(
        *named_columns(
            object_count="count(*)",
            total_bytes="sum(stored_bytes)",
            verified_count="count_if(stored_bytes = local_bytes)",
        )
    )


def list_objects(spark: SparkSession, location: str) -> DataFrame:
    """Read a listing from a ``.parquet`` table, or list a raw zone without opening its objects."""
    if is_table(location):
        return spark.read.schema(LISTING_SCHEMA).parquet(location)
    return list_files(spark, location).selectExpr(
        "file_path AS object_key", "size_bytes"
    )


def reconcile_objects(
    exports_df: DataFrame, listing_df: DataFrame, prefix: str | None = None
) -> DataFrame:
    """Return one row per expected or stored raw zone object, with both sizes and a ``status``."""
    stored_df = listing_df.selectExpr("object_key", "size_bytes AS stored_bytes")
    status = """CASE WHEN stored_bytes IS NULL THEN 'missing'
        WHEN local_bytes IS NULL THEN 'unexpected'
        WHEN local_bytes = stored_bytes THEN 'ok' ELSE 'size_mismatch' END"""
    expected_df = _with_object_metadata(exports_df, prefix).select(
        "object_key", "local_bytes"
    )
    return expected_df.join(stored_df, "object_key", "full").withColumn(
        "status", F.expr(status)
    )
