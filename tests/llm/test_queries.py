"""Tests for the built-in corpus queries, run against the sample tables."""

import hashlib
import re
import struct

import pyarrow.parquet as pq
import pytest

from saldo.llm import queries, queries_sql, recipe
from saldo.llm.__main__ import main
from tests.builders import collect_sorted_rows
from tests.compare import assert_same_table, run_sql
from tests.llm import samples
from tests.llm.test_byte_pairs import make_tiktoken_encoding


def read_column_by_id(data_dir, table, column):
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=["doc_id", column])
            .to_pydict()
            .values()
        )
    )


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "query",
    [queries.substring_dedup, queries.near_duplicate_groups, queries.line_dedup],
)
def test_deduplication_matches_reference_sql(spark, data_dir, query):
    assert_same_table(
        query(spark, data_dir).toArrow(),
        run_sql(data_dir, getattr(queries_sql, query.__name__.upper())),
    )


def test_token_digests_match_tiktoken(spark, data_dir):
    encoding = make_tiktoken_encoding(recipe.load_codec())
    expected = []
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        token_ids = encoding.encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
                sha256(text.encode()),
            )
        )
    assert collect_sorted_rows(queries.token_round_trip(spark, data_dir)) == sorted(
        expected
    )


def test_calibrated_rules_reject_low_quality_and_keep_high_quality_documents(
    spark, data_root
):
    data_dir = data_root / "sf0.1"
    labels = read_column_by_id(data_dir, "labels", "quality")
    verdicts = collect_sorted_rows(
        queries.quality_verdicts(spark, data_dir).where("NOT base_failed"),
        "doc_id",
        "kept",
    )
    kept_by_label = {
        label: [is_kept for doc_id, is_kept in verdicts if labels.get(doc_id) == label]
        for label in (0, 1)
    }
    assert sum(kept_by_label[1]) >= 0.99 * len(kept_by_label[1]) and sum(
        kept_by_label[0]
    ) <= 0.1 * len(kept_by_label[0])


def test_classifier_has_high_holdout_recall_for_both_classes(spark, data_dir):
    labels = read_column_by_id(data_dir, "labels", "quality")
    predictions = collect_sorted_rows(
        queries.quality_scores(spark, data_dir).where("held_out"), "doc_id", "predicted"
    )
    for label in (0, 1):
        is_correct = [
            predicted == label
            for doc_id, predicted in predictions
            if labels.get(doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_mixture_approximates_token_budget_and_domain_weights(spark, data_root):
    data_dir = data_root / "sf0.1"
    budget = 0.9 * sum(
        len(samples.split_words(text))
        for text in read_column_by_id(data_dir, "documents", "text").values()
    )
    tokens_by_domain = dict(
        collect_sorted_rows(
            queries.source_mixture(spark, data_dir).groupBy("domain").sum("n_tokens")
        )
    )
    for domain, weight in recipe.MIXTURE.levels[0].weights.items():
        assert 0.95 * weight * budget < tokens_by_domain[domain] <= weight * budget + 1


def test_classifies_every_page_and_mines_rule_matching_block_override(spark, data_root):
    verdicts = queries.url_verdicts(spark, data_root / "sf0.1").collect()
    assert (
        len(verdicts)
        == pq.read_metadata(data_root / "sf0.1" / "pages.parquet").num_rows
    )
    assert {row.mined_rule for row in verdicts if row.rule == "com/de/"} >= {
        "host:com path:de"
    }


def test_cli_writes_same_fingerprint_for_duplicate_texts(spark, data_dir, tmp_path):
    main(["document_fingerprints", data_dir, f"{tmp_path}/saved.parquet"])
    texts = read_column_by_id(data_dir, "documents", "text")
    fingerprints = read_column_by_id(tmp_path, "saved", "fingerprint")
    assert (
        len({(text, fingerprints[doc_id]) for doc_id, text in texts.items()})
        == len(set(texts.values()))
        < len(texts)
    )
