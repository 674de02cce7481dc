"""Maintenance jobs for a loaded warehouse. None of them modifies its rows."""

import logging
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import CheckFailed, SourceError
from starmart.jobs.runs import MAX_RETRIES, Run, Step, run_steps
from starmart.plans.mart import STAGING_METADATA_KEY
from starmart.plans.schema import FACTS, MONTH_KEY
from starmart.quality.audit import audit_star
from starmart.quality.profiles import union_profiles
from starmart.settings import Settings
from starmart.sources import catalog
from starmart.sources.staging import Staging
from starmart.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)


def run_audit(spark: SparkSession, settings: Settings) -> Run:
    """Reconcile the stored star schema against staging. Any finding fails the run and is reported.

    If ``settings.staging`` is unset, the staging location the warehouse was loaded from is used.
    """

    def audit() -> DataFrame:
        star = _get_published_star(spark, settings)
        folder = (
            settings.staging
            or star.notes.get(STAGING_METADATA_KEY)
            or settings.location("staging")
        )
        findings_df, summaries = audit_star(star, Staging.open(spark, folder))
        for summary in summaries:
            log.info("%s", summary)
        if any(summary.findings for summary in summaries):
            raise CheckFailed("; ".join(map(str, summaries)), findings_df)
        return findings_df

    return run_steps(spark, settings, "audit", [Step("audit", audit)])


def run_statistics(spark: SparkSession, settings: Settings) -> Run:
    """Run :func:`refresh_statistics` on the published star schema."""

    def refresh() -> DataFrame:
        return refresh_statistics(star, settings.catalog_database)

    star = _get_published_star(spark, settings)
    return run_steps(
        spark, settings, "statistics", [Step("refresh", refresh, MAX_RETRIES)]
    )


def refresh_statistics(star: Snapshot, database: str | None = None) -> DataFrame:
    """Register and analyse both fact tables, then read their column statistics from the catalog.

    ``database`` defaults to a dedicated one, named using a hash of the warehouse location.
    """
    database = database or f"star_{sha256(star.root.encode()).hexdigest()[:12]}"
    tables = catalog.register_views(star, database, [fact.name for fact in FACTS])
    log.info("the facts and their statistics are in the database %s", database)
    stats_df = union_profiles(
        {
            name: catalog.read_column_statistics(star.spark, tables[name])
            for name in tables
        }
    )
    return stats_df.filter(f"column_name <> '{MONTH_KEY}'").selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "try_cast(min_value AS decimal(22, 2)) AS min_value",
        "try_cast(max_value AS decimal(22, 2)) AS max_value",
        "approx_distinct",
    )


def _get_published_star(spark: SparkSession, settings: Settings) -> Snapshot:
    star = TableStore(spark, settings.location("warehouse")).snapshot()
    if any(fact.name not in star.tables for fact in FACTS):
        raise SourceError(f"{star.root} holds no loaded warehouse")
    return star
