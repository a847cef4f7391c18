from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from saldo.llm.mixing import MixtureLevel, Mixture, compute_leaf_budgets, mix_sources
from tests.builders import settings, collect_sorted_rows
from tests.llm import samples

LEVELS = (
    MixtureLevel("lang", {"en": 3, "de": 1, "xx": 0}),
    MixtureLevel("source", {"a": 2, ("de", "a"): 1}),
)

# Token count per (lang, source) leaf. Each generated document has ten tokens.
LEAF_DOC_COUNTS = {
    ("en", "a"): 100,
    ("en", "b"): 2000,
    ("de", "a"): 1000,
    ("de", None): 1000,
    ("xx", "a"): 500,
}


def make_stratified_corpus(spark):
    paths = [
        path for path, tokens in LEAF_DOC_COUNTS.items() for _ in range(tokens // 10)
    ]
    return samples.make_corpus_df(
        spark,
        [
            (doc_id, samples.text(doc_id, 10), *path)
            for doc_id, path in enumerate(paths)
        ],
    )


@pytest.mark.parametrize(
    ("tokens", "epochs", "expected"),
    [
        (121, 1, [61, 30, 15, 15, 0]),
        (2000, 1, [100, 1400, 250, 250, 0]),
        (2000, 3, [300, 1200, 250, 250, 0]),
        (3600, 1, [100, 2000, 750, 750, 0]),
        (9999, 2, [200, 4000, 2000, 2000, 0]),
    ],
    ids=[
        "by weight",
        "a sibling fills in",
        "epochs",
        "the parent's sibling fills in",
        "all there is",
    ],
)
def test_leaf_budgets_match_expected_values(spark, tokens, epochs, expected):
    budgets = compute_leaf_budgets(
        make_stratified_corpus(spark), Mixture(LEVELS, tokens, max_epochs=epochs)
    ).collect()
    assert {tuple(row.path): row.budget for row in budgets} == dict(
        zip(LEAF_DOC_COUNTS, expected)
    )


def test_samples_longest_prefix_of_seeded_epochs_within_leaf_budget(spark):
    rows = [
        (n, samples.text(n, 1 + n % 37), "en", "a" if n % 9 == 0 else "b")
        for n in range(400)
    ]
    docs = samples.make_corpus_df(spark, rows)
    mixture = Mixture(LEVELS, tokens=3000, max_epochs=4, seed=7)
    expected = []
    for (_, source), tokens, budget in compute_leaf_budgets(docs, mixture).collect():
        full_epochs, remaining_tokens = divmod(budget, tokens)
        sort_key = F.xxhash64(
            F.xxhash64(F.lit(7), "doc_id", "text"), F.lit(full_epochs).cast("long")
        )
        for (doc_id,) in (
            docs.where(docs.source == source)
            .orderBy(sort_key)
            .select("doc_id")
            .collect()
        ):
            remaining_tokens -= 1 + doc_id % 37
            expected += [
                (doc_id, epoch)
                for epoch in range(full_epochs + (remaining_tokens >= 0))
            ]
    assert max(epoch for _, epoch in expected) == 2
    assert collect_sorted_rows(mix_sources(docs, mixture), "doc_id", "epoch") == sorted(
        expected
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert collect_sorted_rows(
            mix_sources(docs.coalesce(1), mixture), "doc_id", "epoch"
        ) == sorted(expected)
        assert collect_sorted_rows(
            mix_sources(docs, replace(mixture, seed=8)), "doc_id", "epoch"
        ) != sorted(expected)


def test_single_leaf_corpus_does_not_skew_partitions(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'two words' AS text", "'en' AS lang", "'a' AS source"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sampled_df = mix_sources(docs, Mixture(LEVELS, share=0.5))
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                sampled_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 2500


def test_full_budget_samples_each_non_empty_document_once(spark):
    rows = samples.make_edge_case_rows()
    sampled = mix_sources(
        samples.make_corpus_df(spark, rows), Mixture(LEVELS)
    ).toArrow()
    assert Counter(sampled["doc_id"].to_pylist()) == Counter(
        row[0] for row in rows if samples.split_words(row[1])
    )
    samples.assert_extra_columns_preserved(sampled)


def test_handles_empty_corpus_and_rejects_negative_weights(spark):
    assert (
        collect_sorted_rows(
            mix_sources(samples.make_corpus_df(spark, []), Mixture(LEVELS)), "epoch"
        )
        == []
    )
    with pytest.raises(ValueError, match="weights of lang"):
        MixtureLevel("lang", {"en": -1})
