import random

import pytest
from pyspark.sql import functions as F

from saldo.llm.count_min import CountMinSketch
from saldo.llm.substring_dedup import remove_repeated_passages
from tests.builders import collect_sorted_rows
from tests.compare import in_order
from tests.llm import samples


def compute_expected_substring_dedup(rows, window_size):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    first_seen = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: samples.order_of(row[0])):
        for ngram in get_ngrams(samples.split_words(text)):
            first_seen.setdefault(ngram, samples.order_of(doc_id))
    for doc_id, text, *_ in rows:
        words = samples.split_words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if first_seen[ngram] < samples.order_of(doc_id)
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def generate_overlapping_docs():
    rng = random.Random(3)
    shared_words = samples.generate_words("source", 400)
    for doc_id in rng.sample(range(500), 90):
        start = rng.randrange(340)
        doc_words = samples.generate_words(doc_id, 60)
        yield doc_id, " ".join(
            doc_words[: rng.randrange(30)]
            + shared_words[start : start + rng.choice([49, 50, 51, 120])]
            + doc_words[40:]
        )


@pytest.mark.parametrize("window", [50, 3, 1])
def test_removed_words_match_brute_force_reference(spark, window):
    rows = [*generate_overlapping_docs(), *samples.make_edge_case_rows()]
    result = remove_repeated_passages(
        samples.make_corpus_df(spark, rows), window
    ).toArrow()
    actual = [
        (r["doc_id"], r["n_words"], r["n_removed"], samples.split_words(r["text"]))
        for r in result.to_pylist()
    ]
    assert in_order(actual) == in_order(compute_expected_substring_dedup(rows, window))
    samples.assert_extra_columns_preserved(result)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = samples.make_corpus_df(
        spark, [(1, "a b c"), (2, "  x\n\ny a\tb c z\n"), (3, None)]
    )
    assert collect_sorted_rows(
        remove_repeated_passages(docs, 3), "doc_id", "text", "n_chars"
    ) == [
        (1, "a b c", 5),
        (2, "  x\n\ny z\n", 9),
        (3, "", 0),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            remove_repeated_passages(samples.make_corpus_df(spark, [])), "n_removed"
        )
        == []
    )


def test_count_min_sketch_finds_all_duplicate_keys_with_few_false_positives(spark):
    ids_df = spark.range(300_000, numPartitions=5).union(
        spark.range(0, 300_000, 100, 3)
    )
    keys_df = ids_df.withColumn("key", F.xxhash64("id"))
    candidates_df = CountMinSketch(keys_df, "key", 303_000).estimated_repeated(keys_df)
    true_positives, false_positives = candidates_df.agg(
        F.count_if(candidates_df.id % 100 == 0), F.count_if(candidates_df.id % 100 > 0)
    ).first()
    assert true_positives == 6000 and false_positives < 3000
