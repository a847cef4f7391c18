"""Exact n-gram Jaccard self-join using parity sketches, and clustering of the resulting near-duplicates.

1. Exact duplicates are collapsed into a single *node*.
2. Nodes are joined on equal sketch segments within each size band. Nearly all segments are unique and are
   filtered out in a packed shuffle. Each node then drops as many of its most frequent segments as the
   pigeonhole principle allows, so that boilerplate does not generate candidates.
3. Nodes that share a segment with the same pivot form a *candidate group*. Groups are split into bounded-size
   tiles. Within a tile, bit sketches prune pairs, the shingle sets verify the rest, and only spanning edges
   are emitted.
4. A large group is first compared along a ring of tiles, which connects a cluster of near-duplicates in linear
   time. Nodes outside the group's largest component are then compared with the whole group, so no edge is missed.

Link counting uses the same candidate groups but compares all pairs, each in the first group the pair shares.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.batches import (
    split_into_blocks,
    is_duplicated,
    map_texts,
    pack_by_destination,
    unpack_records,
)
from saldo.llm.corpus import (
    DOC_KEY,
    DocumentAnnotations,
    GroupAggregates,
    to_doc_id,
    select_keyed_rows,
    select_keyed_texts,
    stage_and_free_shuffle,
    unpack_row,
)
from saldo.llm.expressions import SHINGLE_WORDS, empty_if_null
from saldo.llm.parity import ParitySketcher, ShingleSets
from saldo.operators import skew
from saldo.operators.graph import connected_components
from saldo.sources.scratch import Staged

_SHINGLES_PER_SHARD = 1_000_000

# Shuffle record for one segment, identified by its shard and ``code``. A collision only adds an extra candidate.
_POSTING_DTYPE = np.dtype(
    [("code", "<u4"), ("node", "<i8"), ("band", "i1"), ("spare", "<i4")]
)
_NO_NODE = -1


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word shingle sets (with A-Z lower-cased) have Jaccard similarity >= ``threshold``.

    A text shorter than one shingle is treated as a single shingle. A text with no words is never linked.
    ``tile_shingles`` controls the memory of a comparison task, which holds about twice that many shingles.
    It does not affect results.
    """

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    tile_shingles: int = 2**17

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be over 0 and at most 1, and a shingle needs a word"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every input row.

        ``component_id`` is the smallest id in the connected component. It is null only if all those ids are null.
        """
        nodes = self._grouped_nodes(docs)
        hot_variants = skew.hot_keys_by_count(
            nodes.rows, "variant", "copies", nodes.metrics["copies"]
        )
        keyed_df = select_keyed_texts(docs).select(
            F.col("doc").alias("own"), "variant", _text_digest()
        )
        component = F.when(F.col("n_shingles") > 0, F.col("first.doc")).otherwise(
            F.col("own")
        )
        return skew.salted_join(
            keyed_df, nodes.rows, ["variant", "digest"], hot_variants
        ).select(
            to_doc_id(F.col("own")).alias("doc_id"),
            "n_shingles",
            to_doc_id(component).alias("component_id"),
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Return the unchanged row of each cluster's first document, only once even if that row is duplicated."""
        first_df = (
            self._grouped_nodes(docs)
            .rows.where(F.col("first") == F.struct(*DOC_KEY))
            .select(*DOC_KEY, "node")
        )
        tiebreaker = F.col("row").dropFields("text").cast("string")
        ranked_df = select_keyed_rows(docs).withColumn(
            "copy",
            F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(tiebreaker)),
        )
        joined_df = ranked_df.where("copy = 1").join(first_df, DOC_KEY, "left")
        return unpack_row(
            joined_df.where(
                F.col("node").isNotNull() | ~empty_if_null("row.text").rlike(r"\S")
            )
        )

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return the smallest ``doc_id``, ``n_copies`` (row count), ``n_shingles`` and ``n_links`` per distinct text.

        ``n_links`` counts the other distinct texts that meet the threshold directly, not transitively.
        Unlike ``groups``, runtime grows with the number of links, so it is quadratic in near-duplicate cluster size.
        """
        nodes, candidates, shingle_sets = self._pooled_nodes(docs)
        group_sizes = GroupAggregates(
            candidates.rows, ["pivot"], chunks=self._chunks(F.sum("weight"))
        )
        members_df = group_sizes.join(candidates.rows).withColumn(
            "chunk", F.pmod(_node_hash(), "chunks")
        )
        chunk_pairs_df = members_df.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
        )
        tile_id = F.least("chunk", "partner") + F.col("chunks") * F.greatest(
            "chunk", "partner"
        )
        side = F.when(F.col("chunk") == F.col("partner"), F.col("node")).otherwise(
            F.col("chunk")
        )
        tiles_df = chunk_pairs_df.select(
            "pivot", tile_id.alias("tile"), "node", side.alias("side")
        )

        pivots_df = candidates.rows.groupBy("node").agg(
            F.collect_list("pivot").alias("pivots")
        )
        earlier_pivots = F.filter("pivots", lambda pivot: pivot < F.col("pivot"))
        enriched_df = tiles_df.join(
            shingle_sets.rows.join(pivots_df, "node"), "node"
        ).withColumn("pivots", earlier_pivots)
        sketcher = self._sketcher
        by_tile = enriched_df.groupBy("pivot", "tile")
        tile_counts_df = by_tile.applyInArrow(
            lambda tile: _count_links(sketcher, tile), "node long, n_links long"
        )
        totals_df = tile_counts_df.groupBy("node").agg(
            F.sum("n_links").alias("n_links")
        )
        link_counts_df = nodes.rows.join(totals_df, "node", "left").select(
            to_doc_id(F.col("doc")).alias("doc_id"),
            F.col("copies").alias("n_copies"),
            "n_shingles",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        result = stage_and_free_shuffle(link_counts_df, "link-counts")
        for table in (nodes, candidates, shingle_sets, group_sizes):
            table.discard()
        return result.rows

    @property
    def _sketcher(self) -> ParitySketcher:
        return ParitySketcher(
            Fraction(self.threshold).limit_denominator(10_000), self.shingle_words
        )

    def _pooled_nodes(self, docs: DataFrame) -> tuple[Staged, Staged, Staged]:
        """Return the nodes (one per distinct text), their candidate groups, and the candidates' shingle sets."""
        sketcher = self._sketcher
        distinct_df = (
            select_keyed_texts(docs)
            .groupBy("text")
            .agg(*(F.min(name).alias(name) for name in DOC_KEY), F.count("*"))
        )
        distinct_df = distinct_df.toDF("text", *DOC_KEY, "copies")
        sized_df = map_texts(
            distinct_df,
            functools.partial(_shingle_set_sizes, sketcher),
            "n_shingles long",
            keep=distinct_df.columns,
        )
        nodes_df = sized_df.select(
            "*", _text_digest(), F.monotonically_increasing_id().alias("node")
        )
        nodes = stage_and_free_shuffle(nodes_df, "texts", shingles=F.sum("n_shingles"))

        texts_df = nodes.rows.where("n_shingles > 0").select("node", "text")
        candidates = _build_candidate_groups(
            _find_shared_segments(texts_df, nodes.metrics["shingles"] or 0, sketcher)
        )
        candidate_nodes = DocumentAnnotations(
            candidates.rows.select("node").distinct(), "pooled"
        )
        candidate_texts_df = texts_df.join(candidate_nodes.rows, "node")
        shingle_sets = stage_and_free_shuffle(
            map_texts(
                candidate_texts_df,
                functools.partial(_serialize_shingle_sets, sketcher),
                "hashes binary",
                ["node"],
            ),
            "sets",
        )
        candidate_nodes.discard()
        return nodes, candidates, shingle_sets

    def _grouped_nodes(self, docs: DataFrame) -> Staged:
        """Return one row per distinct text, with the key of its cluster's first document in ``first``."""
        nodes, candidates, shingle_sets = self._pooled_nodes(docs)
        linked_df = nodes.rows.join(
            self._components(candidates.rows, shingle_sets.rows), "node"
        ).select("node", "component", *DOC_KEY)

        components = GroupAggregates(
            linked_df, ["component"], first=F.min(F.struct(*DOC_KEY))
        )
        clustered_df = nodes.rows.drop("text").join(
            components.join(linked_df).select("node", "first"), "node", "left"
        )
        clustered_df = clustered_df.withColumn(
            "first", F.coalesce("first", F.struct(*DOC_KEY))
        )
        result = stage_and_free_shuffle(
            clustered_df, "near-copies", copies=F.sum("copies")
        )
        for table in (nodes, candidates, shingle_sets, components):
            table.discard()
        return result

    def _components(
        self, candidates_df: DataFrame, shingle_sets_df: DataFrame
    ) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that has at least one edge."""
        group_sizes = GroupAggregates(
            candidates_df, ["pivot"], chunks=self._chunks(F.sum("weight"))
        )
        members_df = group_sizes.join(candidates_df)
        ring_tiles = F.array_distinct(
            F.array(*(F.pmod(_node_hash() + offset, "chunks") for offset in (0, 1)))
        )
        tiles_df = members_df.select(
            "pivot",
            F.explode(ring_tiles).alias("tile"),
            "node",
            F.col("node").alias("label"),
        )
        edges = self._links(tiles_df, shingle_sets_df)
        components_df = connected_components(edges.rows)

        # In a ring of up to three chunks all chunks are adjacent, so those groups are already fully compared.
        if group_sizes.rows.where("chunks > 3").isEmpty():
            return components_df
        large_groups_df = members_df.where("chunks > 3").join(
            components_df, "node", "left"
        )
        labelled_df = large_groups_df.select(
            "pivot", "node", "weight", F.coalesce("component", "node").alias("label")
        )
        extra_edges = self._links(
            self._tiles_for_outsiders(labelled_df, group_sizes.hot_keys),
            shingle_sets_df,
        )
        return (
            connected_components(edges.rows.union(extra_edges.rows))
            if extra_edges.metrics["count"]
            else components_df
        )

    def _tiles_for_outsiders(
        self, members_df: DataFrame, hot_pivots: skew.HotKeys
    ) -> DataFrame:
        """Build tiles that pair each node outside its group's largest component (by weight) with all other members."""
        weights_df = members_df.groupBy("pivot", "label").agg(
            F.sum("weight").alias("weight")
        )
        layouts_df = weights_df.groupBy("pivot").agg(
            F.max(F.struct("weight", "label"))["label"].alias("main"),
            self._chunks(F.max("weight")).alias("inner"),
            self._chunks(F.sum("weight") - F.max("weight")).alias("outer"),
        )
        joined_df = skew.salted_join(
            members_df, layouts_df.where(F.col("outer") > 0), ["pivot"], hot_pivots
        )
        is_main = F.col("label") == F.col("main")
        n_inner = F.col("inner")
        n_outer = F.col("outer")
        chunk = F.when(is_main, n_outer + F.pmod(_node_hash(), n_inner)).otherwise(
            F.pmod(_node_hash(), n_outer)
        )
        other_chunks = F.sequence(
            F.lit(0), F.when(is_main, n_outer).otherwise(n_outer + n_inner) - 1
        )
        tile_ids = F.transform(
            other_chunks,
            lambda other: F.least(chunk, other) + n_outer * F.greatest(chunk, other),
        )
        return joined_df.select(
            "pivot", F.explode(tile_ids).alias("tile"), "node", "label"
        )

    def _chunks(self, weight: Column) -> Column:
        return F.ceil(weight / self.tile_shingles)

    def _links(self, tiles_df: DataFrame, shingle_sets_df: DataFrame) -> Staged:
        sketcher = self._sketcher

        def find_edges(tile: pa.Table) -> pa.Table:
            labels = tile["label"].to_numpy()
            new_labels = sketcher.unite(_deserialize_shingle_sets(tile), labels)
            return pa.table(
                {
                    "source": new_labels[new_labels != labels],
                    "target": labels[new_labels != labels],
                }
            )

        edges_df = (
            tiles_df.join(shingle_sets_df, "node")
            .groupBy("pivot", "tile")
            .applyInArrow(find_edges, "source long, target long")
        )
        return stage_and_free_shuffle(edges_df.distinct(), "links", count=F.count("*"))


def _text_digest() -> Column:
    return F.unhex(F.md5("text")).alias("digest")


def _node_hash() -> Column:
    return F.hash("node").cast("long")


def _shingle_set_sizes(
    sketcher: ParitySketcher, block: pa.RecordBatch
) -> list[np.ndarray]:
    return [sketcher.shingle_sets(block["text"]).sizes]


def _serialize_shingle_sets(
    sketcher: ParitySketcher, block: pa.RecordBatch
) -> list[pa.Array]:
    return [
        pa.array(
            [
                hashes.astype("<u8").tobytes()
                for hashes in sketcher.shingle_sets(block["text"]).each()
            ]
        )
    ]


def _count_links(sketcher: ParitySketcher, tile: pa.Table) -> pa.Table:
    """Count each node's links to other sides of the tile, skipping pairs that share an entry in ``pivots``."""
    pivots = ShingleSets(
        pc.list_flatten(tile["pivots"]).to_numpy(),
        pc.list_value_length(tile["pivots"]).to_numpy(),
    )
    counts = sketcher.count_links(
        _deserialize_shingle_sets(tile), tile["side"].to_numpy(), pivots
    )
    return pa.table({"node": tile["node"], "n_links": counts}).filter(counts > 0)


def _deserialize_shingle_sets(tile: pa.Table) -> ShingleSets:
    sizes = pc.binary_length(tile["hashes"]).to_numpy().astype(np.int64) // 8
    return ShingleSets(unpack_records(tile["hashes"], "<u8"), sizes)


def _find_shared_segments(
    texts_df: DataFrame, total_shingles: int, sketcher: ParitySketcher
) -> Staged:
    """Return ``segment``, ``node``, ``band`` and ``spare`` for segments that occur more than once."""
    partition_fn = functools.partial(
        _partition_segments,
        sketcher,
        total_shingles // _SHINGLES_PER_SHARD + 1,
        skew.salt_count(texts_df),
    )
    by_lane = texts_df.mapInArrow(
        partition_fn, "shard long, lane long, postings binary"
    ).groupBy("shard", "lane")
    return stage_and_free_shuffle(
        by_lane.applyInArrow(
            _filter_shared_segments, "segment long, node long, band byte, spare int"
        ),
        "segments",
    )


def _partition_segments(
    sketcher: ParitySketcher, shards: int, lanes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack segments by shard and lane (a salt within the shard), so that equal segments are co-located in lane 0.

    Segments duplicated within a block are already known to be shared. They go to a nonzero lane and leave one
    marker in lane 0. This limits skew: lane 0 receives a segment at most once per block, however frequent it is.
    """
    for block in split_into_blocks(batches):
        node_ids = block["node"].to_numpy()
        for keys, row_indices, band, spare in sketcher.segments(
            sketcher.shingle_sets(block["text"])
        ):
            duplicate_mask = is_duplicated(keys)
            markers = np.unique(keys[duplicate_mask])
            lane = np.append(
                duplicate_mask * (1 + int(keys.sum() % lanes)),
                np.zeros(len(markers), np.int64),
            )
            codes, shard = np.divmod(np.append(keys, markers), shards)
            postings = np.zeros(len(codes), _POSTING_DTYPE)
            postings["code"], postings["node"] = codes, _NO_NODE
            for name, values in (("node", node_ids), ("band", band), ("spare", spare)):
                postings[name][: len(row_indices)] = values[row_indices]
            destinations, packed = pack_by_destination(
                lane * shards + shard.astype(np.int64), postings
            )
            yield pa.record_batch(
                {
                    "shard": destinations % shards,
                    "lane": destinations // shards,
                    "postings": packed,
                }
            )


def _filter_shared_segments(lane: pa.Table) -> pa.Table:
    postings = unpack_records(lane["postings"], _POSTING_DTYPE)
    shared = postings[
        is_duplicated(postings["code"].copy()) & (postings["node"] != _NO_NODE)
    ]
    segments = lane["shard"][0].as_py() << 32 | shared["code"].astype(np.int64)
    return pa.table(
        {"segment": segments}
        | {name: shared[name].copy() for name in ("node", "band", "spare")}
    )


def _build_candidate_groups(shared_segments: Staged) -> Staged:
    """Return ``pivot``, ``node`` and ``weight`` (in shingles) such that any two similar nodes share a pivot.

    All nodes drop segments in the same global order, so both nodes of a similar pair keep their last shared segment.
    """
    segment_counts = GroupAggregates(shared_segments.rows, ["segment"], min_members=3)
    window = Window.partitionBy("node", "band").orderBy(
        F.desc_nulls_last("members"), "segment"
    )
    ranked_df = segment_counts.join(shared_segments.rows, "left").withColumn(
        "rank", F.row_number().over(window)
    )
    kept_segments = stage_and_free_shuffle(
        ranked_df.where("rank > spare").select("segment", "node", "band"),
        "kept-segments",
    )
    buckets = GroupAggregates(
        kept_segments.rows, ["segment"], min_members=2, pivot=F.min("node")
    )
    # Small sets get a minimum weight, which also bounds the number of nodes per tile.
    weight = F.expr("shiftleft(2L, greatest(max(band), 5))").alias("weight")
    candidates = stage_and_free_shuffle(
        buckets.join(kept_segments.rows).groupBy("pivot", "node").agg(weight), "pools"
    )
    for table in (shared_segments, segment_counts, kept_segments, buckets):
        table.discard()
    return candidates
