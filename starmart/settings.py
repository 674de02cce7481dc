"""Job configuration, including input and output locations."""

import re
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from starmart.errors import SettingsError
from starmart.scratch import create_session_folder

CONFIG_PREFIX = "spark.starmart."
DATASET_SETTING = f"{CONFIG_PREFIX}dataset"


def dataset_name(spark: SparkSession) -> str:
    """Return the dataset name, used as the export and staging table prefix and raw zone folder.

    It is a session-level setting because every query on a landed store must use the same value.
    """
    name = spark.conf.get(DATASET_SETTING, "shop")
    if not re.fullmatch(r"[\w-]+", name):
        raise SettingsError(f"{DATASET_SETTING} may hold only letters, digits, _ and -")
    return name


@dataclass(frozen=True)
class Settings:
    """Job locations and options.

    Input is read from ``exports`` (CSV), ``deliveries`` (weather JSON) and ``inbox`` (Parquet for
    the streaming jobs). Exports are copied to ``raw_zone``, under ``raw_prefix`` (default
    ``raw/<dataset>``). The locations from ``staging`` to ``runs`` default to subfolders of ``root``
    with those names. The loaded star schema is registered in ``catalog_database`` for SQL users.
    """

    root: str | None = None
    exports: str | None = None
    deliveries: str | None = None
    inbox: str | None = None
    raw_zone: str | None = None
    staging: str | None = None
    warehouse: str | None = None
    models: str | None = None
    weather: str | None = None
    increments: str | None = None
    streams: str | None = None
    runs: str | None = None
    catalog_database: str | None = None
    raw_prefix: str | None = None
    retry_seconds: float = 60.0

    _BELOW_ROOT = (
        "staging",
        "warehouse",
        "models",
        "weather",
        "increments",
        "streams",
        "runs",
    )

    @classmethod
    def from_session(cls, spark: SparkSession, **overrides: str | None) -> "Settings":
        """Build settings from ``overrides``, falling back to ``spark.starmart.<setting>``."""
        kwargs = {}
        for field in fields(cls):
            name = field.name
            value = overrides.get(name) or spark.conf.get(CONFIG_PREFIX + name, None)
            if value is not None:
                kwargs[name] = float(value) if field.type is float else value
        return cls(**kwargs)

    @classmethod
    def attended(
        cls, spark: SparkSession, root: str | None = None, **locations: str
    ) -> "Settings":
        """Build settings for an interactive run: no retry delay, and a scratch root by default."""
        return cls(
            root=root or create_session_folder(spark, "run"),
            retry_seconds=0,
            **locations,
        )

    def location(self, name: str) -> str:
        """Resolve the location ``name``. Raise if it is unset and has no default under ``root``."""
        if configured_path := getattr(self, name):
            return configured_path
        if self.root and name in self._BELOW_ROOT:
            return f"{self.root.rstrip('/')}/{name}"
        raise SettingsError(f"the {name} location is not set ({CONFIG_PREFIX}{name})")
