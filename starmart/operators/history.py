"""Build type 2 slowly changing dimension (SCD2) versions from timestamped observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.operators.frames import named_columns
from starmart.scratch import materialize


def build_scd2_versions(
    observations: DataFrame, key: str, time_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per interval in which a key's attributes are unchanged (null-safe comparison).

    Observations must be unique per key and second. Changes are detected within each key and day,
    which bounds a window at 86,400 rows, and days are linked through one summary row each. This
    keeps a skewed key distributed over many tasks.
    """
    day_window = f"OVER (PARTITION BY {key}, _day ORDER BY valid_from)"
    changes = materialize(
        observations.selectExpr(
            key,
            f"{time_col} AS valid_from",
            f"date({time_col}) AS _day",
            f"struct({', '.join(attributes)}) AS _state",
        )
        .selectExpr("*", f"lag(_state) {day_window} AS _previous")
        .filter("NOT _state <=> _previous")
        .selectExpr(
            "* EXCEPT (_previous)",
            f"row_number() {day_window} AS _step",
            f"lead(valid_from) {day_window} AS _next_in_day",
        )
    )
    return (
        changes.join(_link_daily_versions(changes, key), [key, "_day"])
        .filter("_step > _continued")
        .selectExpr(
            key,
            "int(_versions_before + _step - _continued) AS version",
            "_state.*",
            "valid_from",
            "coalesce(_next_in_day, _next_later) AS valid_to",
            "coalesce(_next_in_day, _next_later) IS NULL AS is_current",
        )
    )


def _link_daily_versions(changes: DataFrame, key: str) -> DataFrame:
    """Return one row per key and day that links its versions to those of other days.

    Each row records whether the day continues the previous version (1 or 0), the number of earlier
    versions, and the start of the next version on a later day.
    """
    key_window = f"PARTITION BY {key} ORDER BY _day"
    daily_summary = changes.groupBy(key, "_day").agg(
        *named_columns(
            _steps="count(*)",
            _opening="min_by(_state, _step)",
            _closing="max_by(_state, _step)",
            _first_at="min(valid_from)",
            _second_at="min(valid_from) FILTER (WHERE _step > 1)",
        )
    )
    return (
        daily_summary.selectExpr(
            "*", f"int(_opening <=> lag(_closing) OVER ({key_window})) AS _continued"
        )
        .selectExpr(
            key,
            "_day",
            "_continued",
            "_steps - _continued AS _started",
            "IF(_continued = 1, _second_at, _first_at) AS _first_start",
        )
        .selectExpr(
            "*",
            f"sum(_started) OVER ({key_window}) - _started AS _versions_before",
            f"lead(_first_start) IGNORE NULLS OVER ({key_window}) AS _next_later",
        )
    )
