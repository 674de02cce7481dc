"""The model job: build the models in dependency order, testing each before its dependants."""

from collections import Counter
from collections.abc import Sequence
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from starmart.concurrency import run_concurrently
from starmart.errors import CheckFailed
from starmart.jobs.landing import make_landing_step
from starmart.jobs.runs import Run, Step, run_steps
from starmart.operators.frames import create_literal_df
from starmart.plans.mart import STAGING_METADATA_KEY
from starmart.plans.models import MODELS, Model
from starmart.quality.assertions import Assertion, count_failures
from starmart.quality.profiles import count_table_rows
from starmart.quality.suites import MODEL_TESTS
from starmart.settings import Settings
from starmart.sources.staging import Staging
from starmart.sources.store import TableStore, Transaction

_OUTCOME_SCHEMA = "model string, status string, row_count bigint, failed_tests int"


def run_models(
    spark: SparkSession, settings: Settings, start_at: str | None = None
) -> Run:
    """Run the ``land`` and ``build`` steps. Models are stored separately from the warehouse."""

    def build() -> DataFrame:
        staging = Staging.open(spark, settings.location("staging"))
        return build_and_test(staging, TableStore(spark, settings.location("models")))

    steps = [make_landing_step(spark, settings), Step("build", build)]
    return run_steps(spark, settings, "models", steps, start_at)


def build_models(
    staging: Staging,
    store: TableStore,
    tests: Sequence[Assertion] = (),
    models: Sequence[Model] = MODELS,
) -> tuple[list[str], dict[Assertion, int]]:
    """Materialize and test ``models``; return the built model names and the failed tests.

    Independent models are built concurrently. A model that fails a test stays materialized for
    inspection, but its downstream models are skipped.
    """
    models_by_name = {model.name: model for model in models}
    graph = TopologicalSorter({model.name: model.depends_on for model in models})
    graph.prepare()
    built_models: list[str] = []
    failed_tests: dict[Assertion, int] = {}
    while ready_models := graph.get_ready():
        with store.transaction() as load:
            build_tasks = [
                partial(_materialize_model, load, models_by_name[name], staging)
                for name in ready_models
            ]
            # Find the skewed order keys concurrently, since the fact models will need them.
            run_concurrently(
                store.spark, [*build_tasks, lambda: staging.crowded_orders]
            )
            load.notes[STAGING_METADATA_KEY] = staging.location()
        built_models += ready_models
        failed_tests |= count_failures(
            [test for test in tests if test.model in ready_models], load.read
        )
        graph.done(*set(ready_models).difference(test.model for test in failed_tests))
    return built_models, failed_tests


def _materialize_model(load: Transaction, model: Model, staging: Staging) -> None:
    load.replace(model.name, model.build(staging, load.read))


def build_and_test(
    staging: Staging, store: TableStore, tests: Sequence[Assertion] = MODEL_TESTS
) -> DataFrame:
    """Build and test the models, and report each one as passed, failed or skipped.

    Raises ``CheckFailed`` with the report attached if any test fails.
    """
    built_models, failed_tests = build_models(staging, store, tests)
    snapshot = store.snapshot()
    row_counts = dict(
        count_table_rows({name: snapshot.read(name) for name in built_models}).collect()
    )
    failed_test_counts = Counter(test.model for test in failed_tests)
    outcomes = [
        (
            (
                name,
                "failed" if failed_test_counts[name] else "passed",
                row_counts[name],
                failed_test_counts[name],
            )
            if name in built_models
            else (name, "skipped", None, None)
        )
        for name in (model.name for model in MODELS)
    ]
    report_df = create_literal_df(store.spark, outcomes, _OUTCOME_SCHEMA)
    if failed_tests:
        messages = (
            f"{t.test}({t.model}.{t.column_name}): {n} failures"
            for t, n in failed_tests.items()
        )
        raise CheckFailed("; ".join(messages), report_df)
    return report_df
