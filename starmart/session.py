"""Spark session setup with defaults tuned for these jobs. The library works in any session."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE choose shuffled hash joins over sort-merge joins when all partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep streaming state on disk rather than on the heap, and checkpoint only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BROADCAST_SETTINGS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)


def build_session(
    app_name: str = "starmart", conf: SparkConf | None = None
) -> SparkSession:
    """Get or create a session. Cluster settings and ``conf`` take precedence over the defaults."""
    builder = SparkSession.builder.appName(app_name)
    spark = (builder.config(conf=conf) if conf else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def broadcasts_up_to(spark: SparkSession, size_bytes: int) -> Iterator[None]:
    """Cap the auto-broadcast join thresholds at ``size_bytes`` within a ``with`` block.

    Lower thresholds are left unchanged, and the original settings are restored on exit.
    """
    original_conf = {key: spark.conf.get(key, None) for key in _BROADCAST_SETTINGS}
    default_threshold = spark.conf.get(_BROADCAST_SETTINGS[0])
    keys_to_cap = [
        key
        for key in original_conf
        if _parse_size_bytes(original_conf[key] or default_threshold) > size_bytes
    ]
    try:
        for key in keys_to_cap:
            spark.conf.set(key, size_bytes)
        yield
    finally:
        for key in keys_to_cap:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])


def _parse_size_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
