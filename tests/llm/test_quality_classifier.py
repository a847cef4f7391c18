import itertools

import numpy as np
import pytest

from saldo.llm.quality_classifier import (
    FEATURE_COUNT,
    FactorisationMachine,
    SparseFeatures,
    TrainingConfig,
    fit,
)
from tests.builders import collect_sorted_rows
from tests.llm import samples


def test_linear_time_score_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(
        rng.normal(0, 0.2, FEATURE_COUNT), rng.normal(0, 0.2, (FEATURE_COUNT, 4))
    )
    features = SparseFeatures(
        np.array([3, 70, 900, FEATURE_COUNT - 9, FEATURE_COUNT - 1]), np.array([5])
    )
    terms = list(zip(features.numbers, features.values()))
    pairwise_sum = sum(
        model.vectors[i] @ model.vectors[j] * x * y
        for (i, x), (j, y) in itertools.combinations(terms, 2)
    )
    logit = sum(model.weights[i] * x for i, x in terms) + pairwise_sum
    assert model.predict(features)[0] == pytest.approx([1 / (1 + np.exp(-logit))])


def test_learns_xor_feature_interaction(spark):
    # Uppercase text is labelled positive in one source and negative in the other, which no linear model can fit.
    cases = [(n, n % 2, n // 2 % 2) for n in range(600)]
    rows = [
        (n, (str.upper if is_upper else str)(samples.text(n, 30)), "en", f"src{source}")
        for n, is_upper, source in cases
    ]
    docs = samples.make_corpus_df(spark, rows)
    labels = samples.make_labels_df(
        spark, [(n, is_upper ^ source) for n, is_upper, source in cases[:400]]
    )
    scores = dict(
        collect_sorted_rows(
            fit(docs, labels, ["source"], TrainingConfig(max_examples=300)).score(docs),
            "doc_id",
            "score",
        )
    )
    assert (
        np.mean(
            [
                (scores[n] > 0.5) == is_upper ^ source
                for n, is_upper, source in cases[400:]
            ]
        )
        > 0.95
    )


def test_fit_on_edge_cases_is_independent_of_partitioning(spark):
    rows = samples.make_edge_case_rows()
    docs = samples.make_corpus_df(spark, rows)
    labels = samples.make_labels_df(
        spark, [(901, 0), (908, 1), (908, 0), (909, None), (None, 1), (910, 1), (77, 1)]
    )
    model, single_partition_model = (
        fit(df, labels, ["n_chars"], TrainingConfig(steps=20))
        for df in (docs, docs.coalesce(1))
    )
    assert np.array_equal(model.vectors, single_partition_model.vectors)
    scored = model.score(docs).toArrow()
    assert scored.num_rows == len(rows) and all(
        0 < score < 1 for score in scored["score"].to_pylist()
    )
    samples.assert_extra_columns_preserved(scored)


def test_scores_default_to_one_half_without_labels(spark):
    empty_df = samples.make_corpus_df(spark, [])
    model = fit(empty_df, samples.make_labels_df(spark, []))
    assert collect_sorted_rows(
        model.score(samples.make_corpus_df(spark, [(1, "some words"), (2, None)])),
        "score",
    ) == [(0.5,), (0.5,)]
    assert collect_sorted_rows(model.score(empty_df), "score") == []
