"""Tests that metrics match their definitions and rule order affects cost but not results."""

import re
from collections import Counter
from random import Random
from time import process_time

import pyarrow as pa

from starmart.llm.quality_rules import (
    RULES,
    Rule,
    apply_rules,
    apply_rule_cascade,
    order_rules,
)
from starmart.llm.text_measures import Measures
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    generate_prose,
    generate_fuzz_texts,
)
from tests.support import sort_rows, collect_sorted_rows

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def by_definition(text: str) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_implementation():
    rng = Random(4)
    repetitive_texts = [
        "".join(rng.choices("ab \n ", k=rng.randrange(40))) for _ in range(2000)
    ]
    texts = [*generate_fuzz_texts(2000), *repetitive_texts]
    measures = Measures(pa.array(texts))
    actual = zip(
        *(getattr(measures, name).tolist() for name in BASE_METRIC_COLUMNS), strict=True
    )
    assert list(actual) == list(map(by_definition, texts))


def test_metrics_cover_full_text_of_edge_case_documents(odd_docs, no_docs):
    result_df = apply_rule_cascade(odd_docs, report=BASE_METRIC_COLUMNS)
    expected = [
        (doc_id, *by_definition(text or ""), "extra")
        for doc_id, text in edge_case_documents()
    ]
    assert collect_sorted_rows(
        result_df.select("doc_id", *BASE_METRIC_COLUMNS, "`a.b`")
    ) == sort_rows(expected)
    assert collect_sorted_rows(
        result_df.filter("n_words = 0").select("kept").distinct()
    ) == [(False,)]
    assert collect_sorted_rows(apply_rule_cascade(no_docs)) == []


def test_each_rule_rejects_its_violation_regardless_of_order(table):
    # Synthetic prose, with one variant violating each rule.
    words = generate_prose(Random(5), 200).split()
    texts = {
        None: " ".join(words),
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words[:50] * 3),
        "short_words": " ".join(f"{a}{b}" for a in "abcdefgh" for b in "abcdefgh"),
        "long_words": " ".join(word * 4 for word in words),
        "symbols": "# ".join(words),
        "few_letters": " ".join(f"{word} {n}00" for n, word in enumerate(words)),
        "shouting": " ".join(words).upper(),
        "repeated_lines": "\n".join(
            [" ".join(words[20:]), *[" ".join(words[:20])] * 6]
        ),
        "trailing_off": "...\n".join(f"{word}{n}" for n, word in enumerate(words)),
    }
    docs = table("junk string, text string", texts.items()).coalesce(1)
    for rules in (RULES, RULES[::-1]):
        result_df = apply_rules(docs, rules).select("junk", "rejected_by", "kept")
        assert collect_sorted_rows(result_df) == sort_rows(
            (name, name, name is None) for name in texts
        )


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost(table):
    def make_rule(cost_seconds: float, word_range: range) -> Rule:
        def rejects(measures):
            deadline = process_time() + cost_seconds
            while process_time() < deadline:
                pass
            return (measures.n_words >= word_range.start) & (
                measures.n_words < word_range.stop
            )

        return Rule(f"{word_range}", rejects)

    cheap = make_rule(0.02, range(50))
    redundant = make_rule(0.04, range(40))
    expensive = make_rule(0.6, range(90))
    narrow = make_rule(0.04, range(90, 100))
    docs = table(DOCUMENTS_SCHEMA, [(n, "w " * n) for n in range(100)]).coalesce(1)
    estimates = order_rules(docs, [expensive, redundant, narrow, cheap])
    assert [estimate.rule for estimate in estimates] == [
        cheap,
        narrow,
        expensive,
        redundant,
    ]
    assert [estimate.selectivity for estimate in estimates] == [0.5, 0.2, 1.0, 0.0]


def test_later_rules_skip_rejected_rows(table):
    probe_rule = Rule("sees_short", lambda m: (m.n_words < 50).any() & (m.n_words > 0))
    docs = table(DOCUMENTS_SCHEMA, [(1, "w"), (2, "w " * 50)]).coalesce(1)
    result_df = apply_rules(docs, [RULES[0], probe_rule]).select(
        "doc_id", "rejected_by"
    )
    assert collect_sorted_rows(result_df) == [(1, "too_short"), (2, None)]
