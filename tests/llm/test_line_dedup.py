import random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from saldo.llm import line_dedup, queries
from saldo.llm.line_dedup import LineDedup
from tests.builders import settings, collect_sorted_rows
from tests.compare import in_order, to_sorted_rows
from tests.llm import samples


def compute_expected_line_dedup(rows, threshold, shingle_size):
    seen_token_sets, results = [], {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: samples.order_of(row[0])
    ):
        retained_lines = []
        lines = (text or "").split("\n")
        for line in lines:
            tokens = samples.get_shingles(line, shingle_size)
            if not any(
                samples.are_similar(tokens, other, threshold)
                for other in seen_token_sets
            ):
                retained_lines.append(line)
            seen_token_sets.append(tokens)
        results[doc_id, text] = (
            doc_id,
            None if text is None else "\n".join(retained_lines),
            len(lines) - len(retained_lines),
        )
    return [results[row[:2]] for row in rows]


def corpus():
    """Generate documents from variants of a few small-vocabulary base lines, some of which never appear unedited."""
    rng = random.Random(6)
    base_lines = [
        samples.generate_words(size, size, vocabulary=60)
        for size in (2, 5, 9, 14, 22, 31, 45, 46, 90)
    ]

    def generate_line():
        base_line = rng.choice(base_lines)
        words = samples.edited(base_line, rng, rng.randrange(len(base_line) % 2, 3))
        return rng.choice(
            [
                " ".join(words),
                " ".join(words[rng.randrange(len(words)) // 3 :]),
                "",
                "  ",
            ]
        )

    return [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randrange(1, 9))))
        for doc_id in rng.sample(range(900), 120)
    ]


@pytest.mark.parametrize(
    "dedup",
    [LineDedup(), LineDedup(threshold=0.9, shingle_words=1)],
    ids=["shingles", "words"],
)
def test_removed_lines_match_brute_force(spark, dedup):
    rows_by_id = {row[0]: row for row in samples.make_edge_case_rows()}
    rows = corpus() + [*rows_by_id.values(), rows_by_id[908]]
    result = dedup.remove_later_matches(samples.make_corpus_df(spark, rows)).toArrow()
    expected = in_order(
        compute_expected_line_dedup(rows, dedup.threshold, dedup.shingle_words)
    )
    assert (
        to_sorted_rows(result.select(["doc_id", "text", "n_removed_lines"])) == expected
    )
    samples.assert_extra_columns_preserved(result)


def test_batching_with_truncated_token_counts_finds_all_matches_and_writes_no_text(
    spark, monkeypatch
):
    original_write = DataFrameWriter.parquet
    written_types = set()

    def spy_write(writer, path):
        written_types.update(dtype for _, dtype in writer._df.dtypes)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    for name, value in {
        "_RANKED_TOKENS": 20,
        "_CROWD": 15,
        "_TOKENS_PER_WAVE": 1,
        "_MOST_WAVES": 2,
    }.items():
        monkeypatch.setattr(f"saldo.llm.line_dedup.{name}", value)
    result = (
        LineDedup(shingle_words=1)
        .remove_later_matches(samples.make_corpus_df(spark, corpus()))
        .toArrow()
    )
    assert to_sorted_rows(
        result.select(["doc_id", "text", "n_removed_lines"])
    ) == in_order(compute_expected_line_dedup(corpus(), 0.75, 1))
    assert "bigint" in written_types and "string" not in written_types


@pytest.fixture
def listed(monkeypatch):
    """Record the number of candidate line pairs in each verification pass."""
    original_with_values = line_dedup._LinePairs.with_values
    pair_counts = []

    def spy_with_values(pairs, values):
        pair_counts.append(pairs.rows.count())
        return original_with_values(pairs, values)

    monkeypatch.setattr(line_dedup._LinePairs, "with_values", spy_with_values)
    return pair_counts


def crowd(size):
    """Generate ``size`` synthetic near-duplicates, preceded by one-word lines holding each shared token's first occurrence."""
    shared_words = [f"word{n}" for n in range(30)]
    return [
        (0, "\n".join(shared_words)),
        *((n, " ".join([*shared_words, f"own{n}"])) for n in range(1, size + 1)),
    ]


def test_large_cluster_with_unmatched_first_line_avoids_all_pairs_comparison(
    spark, listed
):
    rows = crowd(600)
    result = collect_sorted_rows(
        LineDedup(shingle_words=1).later_matches(samples.make_corpus_df(spark, rows)),
        "doc",
        "number",
    )
    assert result == [(n, 0) for n in range(2, 601)]
    assert sum(listed) < 10 * len(rows)


def test_pipeline_stage_deduplicates_large_cluster_with_few_candidate_pairs(
    spark, tmp_path, listed
):
    rows = crowd(200)
    deduplicated_df = corpus_pipeline.remove_repeated_lines(
        spark, samples.make_corpus_df(spark, rows, clashing=False), str(tmp_path)
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == rows[:2]
    assert sum(listed) < 10 * len(rows)


def test_finds_single_match_among_many_near_misses(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_CROWD", 100)
    # Synthetic data with near-uniform word frequencies, so no rare token narrows down the candidates.
    rng = random.Random(8)
    vocabulary = [f"word{n}" for n in range(24)]
    rows = [(doc_id, " ".join(rng.sample(vocabulary, 14))) for doc_id in range(500)]
    result = (
        LineDedup(shingle_words=1)
        .remove_later_matches(samples.make_corpus_df(spark, rows))
        .toArrow()
    )
    assert to_sorted_rows(
        result.select(["doc_id", "text", "n_removed_lines"])
    ) == in_order(compute_expected_line_dedup(rows, 0.75, 1))


def test_words_with_colliding_32_bit_hashes_remain_distinct(spark):
    hashes_df = (
        spark.range(300_000)
        .selectExpr("hex(xxhash64(id)) AS word")
        .selectExpr("word", "hash(word) AS short")
    )
    word_a, word_b = (
        hashes_df.join(hashes_df.toDF("other", "short"), "short")
        .where("word < other")
        .first()[1:]
    )
    rows = [
        (1, f"{word_a} {word_b} a"),
        (2, f"{word_a} {word_b} a b"),
        (3, f"{word_a} c"),
        (4, f"{word_b} c"),
    ]
    assert collect_sorted_rows(
        LineDedup(shingle_words=1).later_matches(samples.make_corpus_df(spark, rows)),
        "doc",
    ) == [(2,)]


def test_bitmap_filter_is_exact_at_threshold_without_null_or_overflow_checks(spark):
    rows = [
        (1, 3, 1, 0, 0, 0, [7]),
        (2, 4, 0, 0, 0, 0, [7]),
        (3, 3, 0, 0, 0, 1, [7]),
        (4, 2**31 - 1, -1, 0, 0, 0, [8]),
    ]
    schema = "line long, size int, bits0 long, bits1 long, bits2 long, bits3 long, prefix array<int>"
    postings_df = line_dedup._prefix_postings(spark.createDataFrame(rows, schema))
    assert not any(field.nullable for field in postings_df.schema["own"].dataType)
    pairs_df = postings_df.join(postings_df.toDF("token", "other"), "token").where(
        "own.line <= other.line"
    )
    candidates_df = pairs_df.where(
        LineDedup()._are_near(pairs_df.own, pairs_df.other)
    ).selectExpr("own.line", "other.line AS partner")
    assert collect_sorted_rows(candidates_df) == [
        (1, 1),
        (1, 2),
        (2, 2),
        (2, 3),
        (3, 3),
        (4, 4),
    ]


def test_frequency_rank_fits_in_one_byte_and_increases_with_count():
    ranks = line_dedup._frequency_rank(np.array([1, 2, 1000, 10**9, 10**15]))
    assert ranks.itemsize == 1 and ranks.tolist() == [-32, -30, -13, 27, 31]


def test_handles_threshold_ties_matches_to_removed_lines_and_duplicate_ids(
    spark, monkeypatch
):
    monkeypatch.setattr("saldo.llm.corpus.FINDINGS_BROADCAST_BYTES", 0)
    rows = [(1, "a b c\n\na b c d"), (2, "b c d\na b\n"), (3, "x\ny"), (3, "x\nz")]
    result = collect_sorted_rows(
        LineDedup(shingle_words=1).remove_later_matches(
            samples.make_corpus_df(spark, rows)
        ),
        "doc_id",
        "text",
    )
    assert result[:2] == [(1, "a b c\n"), (2, "a b\n")]
    assert result[2:] in ([(3, "x\ny"), (3, "z")], [(3, "x\nz"), (3, "y")])


def test_lines_with_repeated_words_match_brute_force(spark):
    rng = random.Random(7)
    patterns = [
        samples.generate_words(period, period, vocabulary=9)
        for period in (1, 2, 3, 7, 20)
    ]
    patterns += [["x" * size for size in (31, 32, 63, 64, 200)]]

    def generate_line():
        words = rng.choice(patterns) * rng.choice([1, 2, 5, 300])
        return rng.choice([" ", "\t", " \r "]).join(
            words + samples.generate_words(rng.randrange(3), rng.randrange(3))
        )

    rows = [(doc_id, f"{generate_line()}\n{generate_line()}") for doc_id in range(80)]
    result = (
        LineDedup().remove_later_matches(samples.make_corpus_df(spark, rows)).toArrow()
    )
    assert to_sorted_rows(
        result.select(["doc_id", "text", "n_removed_lines"])
    ) == in_order(compute_expected_line_dedup(rows, 0.75, 5))


def test_query_and_pipeline_stage_remove_short_line_with_one_word_changed(
    spark, tmp_path
):
    rows = [(1, "a b c d e f g h"), (2, "a b c x e f g h\na b c y z f g h")]
    docs_df = samples.make_corpus_df(spark, rows, clashing=False)
    expected = [rows[0], (2, "a b c y z f g h")]
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_sorted_rows(queries.line_dedup(spark, str(tmp_path)), "doc_id", "text")
        == expected
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.remove_repeated_lines(spark, docs_df, str(tmp_path)),
            "doc_id",
            "text",
        )
        == expected
    )


def test_empty_corpus_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            LineDedup().remove_later_matches(samples.make_corpus_df(spark, [])),
            "n_removed_lines",
        )
        == []
    )


def test_prefilter_hashes_and_shuffles_lines_once_without_python_udfs(
    spark, data_dir, capsys
):
    texts_df = spark.read.parquet(f"{data_dir}/documents.parquet").select("text")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        candidates_df = LineDedup()._screen(texts_df)
        candidates_df.collect()
    candidates_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (
        plan.count("FileScan") == plan.count("+- Exchange hashpartitioning(token") == 1
    )
    assert plan.count("octet_length") == 1 and "Python" not in plan
