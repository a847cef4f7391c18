import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from saldo.llm import quality_rules
from saldo.llm.quality_rules import (
    RULES,
    Thresholds,
    binomial_cdf,
    calibrate_thresholds,
)
from saldo.llm.text_statistics import COUNTS
from tests.builders import collect_sorted_rows
from tests.compare import in_order, to_sorted_rows
from tests.llm import samples


def compute_expected_counts(text):
    words = samples.split_words(text)
    lines = [line for line in (text or "").split("\n") if samples.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(5)
    fragments = ["a", "b", "é#", "<|>", " ", " ", "\n", "\r\n"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(200)
    ] + samples.make_edge_case_rows()
    result = quality_rules.measure(samples.make_corpus_df(spark, rows)).toArrow()
    counts = result.select(
        [
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ]
    )
    assert to_sorted_rows(counts) == in_order(
        (row[0], *compute_expected_counts(row[1])) for row in rows
    )
    samples.assert_extra_columns_preserved(result)


def test_binomial_cdf_matches_direct_summation():
    for successes, trials in [(0, 59), (3, 200), (10, 10), (40, 900)]:
        terms = (
            math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
            for k in range(successes + 1)
        )
        assert binomial_cdf(successes, trials, 0.05) == pytest.approx(sum(terms))


def make_labelled_counts(spark, groups):
    """Build metrics and labels DataFrames for 100-word documents from (lang, n_symbols, label, n_docs) tuples."""
    doc_specs = [group[:3] for group in groups for _ in range(group[3])]
    default_counts = dict.fromkeys(COUNTS, 0) | {"n_words": 100, "word_chars": 500}
    rows = [
        default_counts | {"doc_id": n, "lang": lang, "n_symbols": n_symbols}
        for n, (lang, n_symbols, _) in enumerate(doc_specs)
    ]
    labels = samples.make_labels_df(
        spark, [(n, label) for n, (_, _, label) in enumerate(doc_specs)]
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows)), labels


def test_selects_strictest_holdout_validated_threshold_per_stratum(spark):
    prose = [
        ("en", 0, 1, 400),
        ("en", 15, 0, 100),
        ("en", 300, 0, 300),
        ("en", 300, None, 50),
    ]
    # 10% of the good code documents have as many symbols as the borderline low-quality prose,
    # and 20% of the good tables have as many as the worst.
    code = [("code", 0, 1, 360), ("code", 15, 1, 40)]
    tables = [("tables", 0, 1, 320), ("tables", 300, 1, 80)]
    small_strata = [("eo", 0, 1, 70), ("la", 0, 1, 70), (None, 0, 1, 70)]
    rules = [
        quality_rules.QualityRule("worst", "n_symbols", "n_words", (1.0,)),
        RULES[0],
    ]
    metrics_df, labels = make_labelled_counts(
        spark, prose + code + tables + small_strata + [("code", 15, 1, 45)]
    )
    thresholds = calibrate_thresholds(metrics_df, labels, rules=rules)
    good_docs_df = quality_rules.apply_quality_rules(metrics_df, thresholds).join(
        labels.where("quality = 1"), "doc_id"
    )
    assert collect_sorted_rows(good_docs_df.where("NOT kept"), "lang") == []
    assert thresholds.by_stratum["en"]["symbols"] == thresholds.pooled["symbols"] == 0.1
    assert thresholds.by_stratum["tables"] == {} and set(thresholds.by_stratum) == {
        "en",
        "code",
        "tables",
    }


def test_insufficient_labels_produce_no_thresholds(spark):
    thresholds = calibrate_thresholds(
        *make_labelled_counts(spark, [("en", 0, 1, 40), ("en", 300, 0, 40)])
    )
    assert (thresholds.by_stratum, thresholds.pooled) == ({}, {})
    empty_df = quality_rules.measure(samples.make_corpus_df(spark, []))
    assert (
        collect_sorted_rows(
            quality_rules.apply_quality_rules(
                empty_df,
                calibrate_thresholds(empty_df, samples.make_labels_df(spark, [])),
            ),
            "kept",
        )
        == []
    )


def test_filter_thresholds_are_inclusive(spark):
    words = [f"word{i}" for i in range(100)]
    cases = {
        1: words[:50],
        2: words[:49],
        3: words[:75] + words[:25],
        4: words[:74] + words[:25],
        5: ["#" * 10, *words[1:]],
        6: ["#" * 11, *words[1:]],
    }
    rows = [(doc_id, " ".join(doc_words)) for doc_id, doc_words in cases.items()]
    rows += [
        (7, rows[-1][1], "code", None),
        (8, rows[-1][1], None, None),
        (9, None),
        rows[0],
    ]
    docs = samples.make_corpus_df(spark, rows).withColumnRenamed("source", "kept")
    filtered_df = quality_rules.filter_passing_docs(
        docs, Thresholds(RULES, "lang", {"code": {}}, {"symbols": 0.1})
    )
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.where("doc_id IN (1, 3, 5, 7)")
    )
