import itertools
import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saldo.llm.jaccard_join import JaccardJoin
from saldo.llm.parity import ParitySketcher
from tests.builders import collect_sorted_rows
from tests.compare import in_order
from tests.llm import samples


def compute_expected_clusters(rows, threshold=0.75, shingle_size=5):
    shingle_sets = [
        samples.get_shingles(samples.lower_ascii(row[1]), shingle_size) for row in rows
    ]
    labels = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and samples.are_similar(
            shingle_sets[i], shingle_sets[j], threshold
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for row, shingles, row_label in zip(rows, shingle_sets, labels):
        ids = [member[0] for member, label in zip(rows, labels) if label == row_label]
        yield row[0], len(shingles), min(ids, key=samples.order_of)


def generate_near_duplicates():
    """Generate texts of varying length with near-threshold copies, a chain of successive edits, and a shared passage."""
    rng, texts, passage = random.Random(8), [], samples.generate_words("passage", 40)
    for size in (5, 8, 19, 35, 68, 130, 260, 520):
        original = samples.generate_words(size, size)
        texts += [
            samples.edited(original, rng, rng.randrange(size // 25 + 2))
            for _ in range(8)
        ]
        texts += [
            original[: len(original) * numerator // 20] for numerator in (14, 15, 16)
        ]
    chain_start = samples.generate_words(1, 90)
    texts += itertools.accumulate(
        range(15), lambda words, _: samples.edited(words, rng, 2), initial=chain_start
    )
    texts += [
        passage + samples.generate_words(f"tail{i}", rng.randrange(3, 25))
        for i in range(60)
    ]
    return [
        (doc_id, " ".join(words))
        for doc_id, words in zip(rng.sample(range(900), len(texts)), texts)
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(tile_shingles=300),
        JaccardJoin(threshold=0.4, shingle_words=2),
    ],
    ids=["default", "small tiles", "loose"],
)
def test_clusters_match_brute_force(spark, join):
    rows = generate_near_duplicates() + samples.make_edge_case_rows()
    expected = in_order(
        compute_expected_clusters(rows, join.threshold, join.shingle_words)
    )
    assert (
        collect_sorted_rows(join.groups(samples.make_corpus_df(spark, rows)))
        == expected
    )


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(0.4, 2, 300)],
    ids=["default", "loose in small tiles"],
)
def test_link_counts_match_brute_force(spark, join):
    rows = (
        generate_near_duplicates()
        + samples.make_edge_case_rows()
        + [(1000 + n, f"{samples.text('crowd', 50)} {n}") for n in range(60)]
    )
    shingles_by_text = {
        row[1]
        or "": samples.get_shingles(samples.lower_ascii(row[1]), join.shingle_words)
        for row in rows
    }
    expected = []
    for text, shingles in shingles_by_text.items():
        ids = [row[0] for row in rows if (row[1] or "") == text]
        num_links = sum(
            samples.are_similar(shingles, shingles_by_text[other], join.threshold)
            for other in shingles_by_text
            if other != text
        )
        expected.append(
            (min(ids, key=samples.order_of), len(ids), len(shingles), num_links)
        )
    assert collect_sorted_rows(
        join.link_counts(samples.make_corpus_df(spark, rows))
    ) == in_order(expected)


def test_empty_corpus_has_no_link_counts(spark):
    assert (
        collect_sorted_rows(
            JaccardJoin().link_counts(samples.make_corpus_df(spark, []))
        )
        == []
    )


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    rows = [
        (3, "a b c d e f g h"),
        (1, "A B C D E F G"),
        (1, "A B C D E F G"),
        (2, "a b c d e f"),
        (4, ""),
        (5, None),
    ]
    deduplicated = (
        JaccardJoin()
        .keep_first(samples.make_corpus_df(spark, [*rows, (None, "a b c d e f")]))
        .toArrow()
    )
    assert sorted(deduplicated["doc_id"].to_pylist()) == [1, 2, 4, 5]
    samples.assert_extra_columns_preserved(deduplicated)


def test_large_cluster_uses_bounded_tiles_without_all_pairs_comparison(
    spark, monkeypatch
):
    original_links = JaccardJoin._links
    tile_sizes_by_pass = []

    def spy_links(self, tiles, sets):
        tile_sizes_by_pass.append(
            [
                size
                for (size,) in collect_sorted_rows(
                    tiles.groupBy("pivot", "tile").count(), "count"
                )
            ]
        )
        return original_links(self, tiles, sets)

    monkeypatch.setattr(JaccardJoin, "_links", spy_links)
    rows = [(doc_id, f"{samples.text('crowd', 50)} {doc_id}") for doc_id in range(2000)]
    clusters_df = JaccardJoin(tile_shingles=3200).groups(
        samples.make_corpus_df(spark, rows)
    )
    assert collect_sorted_rows(clusters_df.select("component_id").distinct()) == [(0,)]
    ring_tile_sizes, fallback_tile_sizes = tile_sizes_by_pass
    # Each near-duplicate lands in two tiles per candidate pool. The one segment that differs in the first
    # document can create a second pool.
    assert (
        max(ring_tile_sizes) < 150
        and sum(ring_tile_sizes) <= 4 * len(rows)
        and not fallback_tile_sizes
    )


def test_empty_corpus_has_no_clusters(spark):
    assert (
        collect_sorted_rows(JaccardJoin().groups(samples.make_corpus_df(spark, [])))
        == []
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 150),
    st.integers(0, 10**6),
    st.sampled_from(["3/4", "1/2", "1/5", "1"]),
    st.sampled_from([1, 3]),
)
def test_sets_at_threshold_share_a_segment_after_pruning(
    overlap, seed, threshold, spread
):
    sketcher = ParitySketcher(Fraction(threshold), 1, spread)
    rng = random.Random(seed)
    words = [f"w{seed}-{i}" for i in range(int(overlap / sketcher.threshold))]
    split_index = rng.randint(overlap, len(words))
    shingle_sets = sketcher.shingle_sets(
        pa.array(
            [
                " ".join(words[:split_index]),
                " ".join(words[:overlap] + words[split_index:]),
            ]
        )
    )
    retained_keys = [set(), set()]
    for keys, set_indices, _, num_prunable in sketcher.segments(shingle_sets):
        for set_index in (0, 1):
            retained_keys[set_index].update(
                sorted(keys[set_indices == set_index])[num_prunable[set_index] :]
            )
    assert retained_keys[0] & retained_keys[1]
