"""Filter documents with a rule cascade: each rule runs only on documents that passed earlier ones.

Rule order affects cost but never which documents pass. It is chosen by profiling each rule's CPU
time and rejection rate on a sample, so the rule with the most rejections per second runs first.
"""

from collections.abc import Callable, Iterator, Sequence
from copy import copy
from dataclasses import dataclass
from time import process_time

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import annotate, rebatch_by_text_size, sanitized_text
from starmart.llm.text_measures import Measures
from starmart.operators.frames import named_columns
from starmart.tasks import Batches, Columns, map_batches

SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """A named quality rule. ``rejects`` returns a boolean mask of the failing texts in a batch."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's cost in seconds per document and its rejection rate on documents that reach it."""

    rule: Rule
    cost: float
    selectivity: float


TOO_SHORT = Rule("too_short", lambda m: m.n_words < 50)
REPETITIVE = Rule("repetitive", lambda m: 100 * m.n_repeat_words > 50 * m.n_words)

# Based on Rae et al. (2021), relaxed for long words and repeated lines, which good texts also have.
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("short_words", lambda m: m.word_chars < 3 * m.n_words),
    Rule("long_words", lambda m: m.word_chars > 12 * m.n_words),
    Rule("symbols", lambda m: 100 * m.n_symbols > 10 * m.n_words),
    Rule("few_letters", lambda m: 100 * m.n_letter_words < 80 * m.n_words),
    Rule("shouting", lambda m: 100 * m.n_capital_words > 30 * m.n_words),
    Rule("repeated_lines", lambda m: 100 * m.dup_line_chars > 30 * m.word_chars),
    Rule("trailing_off", lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines),
)


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Rank rules by descending rejection rate per unit cost on about ``sample_rows`` documents.

    Rules overlap, so each rate counts only documents that passed all earlier rules. Costs exclude
    the measures in ``report``, which are computed regardless. Ties go to the cheaper rule, and an
    empty sample preserves the input order. Profiling runs on the executors; the driver collects
    one row per combination of rule outcomes.
    """

    def profile_rules(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            measures, _ = _compute_measures(batch["text"], report)
            masks, timestamps = [], [process_time()]
            for rule in rules:
                masks.append(rule.rejects(copy(measures)))
                timestamps.append(process_time())
            seconds = [np.diff(timestamps) / len(batch)] * len(batch)
            yield {"rejected": list(np.column_stack(masks)), "seconds": seconds}

    if not rules:
        return []
    sample = docs.sample(min(1.0, sample_rows / max(1, docs.count())), seed=0).select(
        sanitized_text()
    )
    profiled = map_batches(
        sample, profile_rules, "rejected array<boolean>, seconds array<double>"
    )
    seconds = F.array([F.sum(F.col("seconds")[i]) for i in range(len(rules))])
    stats = (
        profiled.groupBy("rejected")
        .agg(*named_columns(texts="count(*)", seconds=seconds))
        .collect()
    )
    if not stats:
        return [RuleEstimate(rule, 0.0, 0.0) for rule in rules]

    rejected, doc_counts, cpu_seconds = map(np.array, zip(*stats, strict=True))
    costs = np.maximum(cpu_seconds.sum(axis=0) / doc_counts.sum(), 1e-12)
    remaining, estimates = list(range(len(rules))), []
    while remaining:
        rejection_rates = doc_counts @ rejected / max(1, doc_counts.sum())
        best = remaining.pop(
            np.lexsort((costs[remaining], -(rejection_rates / costs)[remaining]))[0]
        )
        estimates.append(
            RuleEstimate(rules[best], float(costs[best]), float(rejection_rates[best]))
        )
        doc_counts = doc_counts * ~rejected[:, best]
    return estimates


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first failed rule, if any) and the measures in ``report``.

    All measures are 0 for null or empty text, so the default rules reject it as too short. All rows
    and other columns are preserved; existing columns with the output names are replaced.
    """

    def evaluate_batch(texts: pa.Array) -> Columns:
        measures, reported = _compute_measures(texts, report)
        first_failed = np.full(len(texts), len(rules))
        remaining = np.arange(len(texts))
        for rule_index, rule in enumerate(rules):
            if not len(remaining):
                break
            rejected = rule.rejects(measures)
            first_failed[remaining[rejected]] = rule_index
            remaining = remaining[~rejected]
            measures = measures.only(~rejected)
        names = pa.array([*(rule.name for rule in rules), None], pa.string())
        return {
            **reported,
            "kept": first_failed == len(rules),
            "rejected_by": names.take(first_failed),
        }

    columns = [
        *(f"{name} bigint" for name in report),
        "kept boolean",
        "rejected_by string",
    ]
    return annotate(docs, evaluate_batch, ", ".join(columns))


def apply_rule_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Run :func:`apply_rules` in the order chosen by :func:`order_rules`.

    The order depends on timings, so ``rejected_by`` can differ between runs if a text fails several
    rules. ``kept`` is deterministic.
    """
    estimates = order_rules(docs, rules, report, sample_rows)
    return apply_rules(docs, [estimate.rule for estimate in estimates], report)


def _compute_measures(
    texts: pa.Array, names: Sequence[str]
) -> tuple[Measures, dict[str, np.ndarray]]:
    measures = Measures(texts)
    return measures, {name: getattr(measures, name) for name in names}
