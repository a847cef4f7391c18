import pytest
from pyspark.sql import functions as F

from saldo.llm.fingerprints import BottomKSketcher, from_hex, to_hex
from tests.builders import collect_sorted_rows
from tests.llm import samples


def estimate_similarities(spark, sketcher, pairs):
    pairs_df = samples.make_corpus_df(
        spark,
        [(doc_id, left, right, None) for doc_id, (left, right) in enumerate(pairs)],
    )
    sketches_df = sketcher.fingerprint(sketcher.fingerprint(pairs_df), "lang", "other")
    metrics = (sketcher.resemblance, sketcher.containment)
    columns = [
        *(metric("sketch", "other") for metric in metrics),
        sketcher.distinct_count("sketch"),
    ]
    return [row[1:] for row in collect_sorted_rows(sketches_df, "doc_id", *columns)]


def exact(left, right):
    left = samples.get_shingles(left)
    right = samples.get_shingles(right)
    overlap = len(left & right)
    return (
        overlap / len(left | right) if left | right else 1,
        overlap / len(left) if left else 1,
        len(left),
    )


def test_estimates_are_exact_for_small_sets(spark):
    texts = [
        row[1]
        for row in samples.make_edge_case_rows()
        if len(samples.get_shingles(row[1])) < 128
    ]
    pairs = [(left, right) for left in texts for right in texts]
    assert estimate_similarities(spark, BottomKSketcher(), pairs) == [
        pytest.approx(exact(*pair)) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    words = samples.generate_words("book", 30_000)
    pairs = [
        (" ".join(words[start : start + 8000]), " ".join(words[:12_000]))
        for start in range(0, 16_000, 2000)
    ]
    for pair, (resemblance, containment, count) in zip(
        pairs, estimate_similarities(spark, BottomKSketcher(k=1024), pairs)
    ):
        assert (resemblance, containment) == pytest.approx(exact(*pair)[:2], abs=0.06)
        assert count == pytest.approx(exact(*pair)[2], rel=0.12)


def test_containment_of_tiny_set_in_huge_set_is_null(spark):
    assert (
        estimate_similarities(
            spark, BottomKSketcher(k=2), [("a b", samples.text("huge", 20_000))]
        )[0][1]
        is None
    )


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    sketcher = BottomKSketcher(k=32)
    words = samples.generate_words("parts", 900)
    chunks = [(1, " ".join(words[start : start + 104])) for start in range(0, 900, 100)]
    sketches_df = sketcher.fingerprint(
        samples.make_corpus_df(
            spark, [*chunks, *chunks, (2, " ".join(words)), (None, None)]
        )
    )
    (_, empty_sketch), (_, merged_sketch), (_, full_sketch) = collect_sorted_rows(
        sketcher.merge_groups(sketches_df, ["doc_id"])
    )
    assert (
        merged_sketch == full_sketch and len(full_sketch) == 32 and empty_sketch == []
    )

    half_sketches = [
        sketcher.sketch(F.lit(" ".join(half))) for half in (words[:504], words[500:])
    ]
    assert collect_sorted_rows(
        spark.range(1).select(from_hex(to_hex(sketcher.merge(*half_sketches))))
    ) == [(full_sketch,)]


def test_preserves_extra_columns_and_handles_empty_corpus(spark):
    samples.assert_extra_columns_preserved(
        BottomKSketcher()
        .fingerprint(samples.make_corpus_df(spark, samples.make_edge_case_rows()))
        .toArrow()
    )
    assert (
        collect_sorted_rows(
            BottomKSketcher().merge_groups(
                BottomKSketcher().fingerprint(samples.make_corpus_df(spark, [])),
                ["source"],
            )
        )
        == []
    )
