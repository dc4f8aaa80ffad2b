"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Sketch every text in one pass. Documents with identical sets collapse into one *node*.
2. Assign nodes to LSH buckets by banding the sketch registers. Buckets that share their most
   central node overlap heavily, so they are merged into that node's *neighbourhood*.
3. Compare each node with the centres of its neighbourhoods. This resolves most of a cluster in
   linear time, even a very large one.
4. Split neighbourhoods that still span multiple components into tiles, and compare all
   cross-component pairs in each tile. Candidates are not capped, so no edge is dropped.

Each comparison estimates similarity from the sketches, then verifies it on the full sets. Shared
boilerplate inflates buckets with nodes that are not near-duplicates. Before step 4, nodes with too
many private shingles to reach the threshold with any other component are pruned, which is lossless.
Nodes that narrowly miss a large cluster remain, and must be compared with all its members.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.corpus import (
    ROW_KEY,
    map_texts,
    row_key_columns,
    sanitized_text,
    without,
)
from tillstream.llm.private_shingles import count_private_shingles
from tillstream.llm.setsketch import choose_band_width, compute_sketches
from tillstream.llm.tiles import (
    SimilarityConfig,
    verify_candidates,
    screen,
    shingle_sets,
)
from tillstream.llm.words import run_sums, splitmix64
from tillstream.operators.graphs import connected_components
from tillstream.operators.skew import (
    find_hot_keys,
    join_lookup,
    repeat_rows,
    salted_join,
)
from tillstream.scratch import materialize, make_materializer, create_workspace

# Mean number of nodes per side of a full tile. Larger neighbourhoods are considered oversized.
BLOCK_NODES = 128

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_BROADCAST_IDS = 4_000_000
_DOCUMENTS_PER_TASK = 10_000

_Materializer = Callable[[DataFrame], DataFrame]


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    A component's id is its smallest document id, and that document is kept. Texts are never
    truncated. Null texts and texts without words match nothing. Neither does a row with a null id:
    it is kept, with a null component. Rows that share an id are treated as one document with one
    result; if their texts differ, the text to compare is chosen by hash. Other columns are not
    read.
    """
    return _compute_clusters(documents, config).drop(*ROW_KEY)


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``cluster_near_duplicates``, preserving all input columns."""
    return without(
        documents, _compute_clusters(documents, config).filter(~F.col("kept"))
    )


def _compute_clusters(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = documents.select(
        *row_key_columns(),
        F.col("doc_id").cast("bigint").alias("node"),
        sanitized_text(),
    )
    with create_workspace(documents.sparkSession, "near-duplicates") as workspace:
        sketches = materialize(_compute_sketches(texts, config), workspace)
        materializer = make_materializer(
            workspace, sketches.count() // _DOCUMENTS_PER_TASK
        )
        version = F.row_number().over(Window.partitionBy("node").orderBy("key_hash"))
        eligible = (
            sketches.filter("n_shingles > 0 AND node IS NOT NULL")
            .withColumn("version", version)
            .filter("version = 1")
        )
        min_node = F.min("node").alias("node")
        row_count = F.count("*").alias("rows")
        distinct_sets = materializer(
            eligible.groupBy(_DIGEST_COLUMNS).agg(min_node, row_count)
        )
        nodes = eligible.join(distinct_sets, "node", "left_semi")
        components = _EdgeSearch(nodes, texts, config, materializer).components()

        duplicate_sets = materializer(
            distinct_sets.join(components, "node", "left")
            .filter("rows > 1 OR component < node")
            .select(
                *_DIGEST_COLUMNS,
                "rows",
                F.coalesce("component", "node").alias("component"),
            )
        )
        clustered = join_lookup(
            eligible.select("node", *_DIGEST_COLUMNS),
            duplicate_sets,
            _DIGEST_COLUMNS,
            load="rows",
        )
        component = F.coalesce("component", "node")
        return materialize(
            sketches.join(clustered.select("node", "component"), "node", "left").select(
                *ROW_KEY,
                F.col("node").alias("doc_id"),
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("node")).alias("kept"),
            )
        )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's size, 128-bit digest for exact matching, and sketch registers."""

    def sketch_batch(batch: pa.Array) -> dict:
        shingles, sizes = shingle_sets(batch, config.shingle_words)
        registers = compute_sketches(shingles, sizes, config.registers).astype("<u2")
        return {
            "n_shingles": sizes,
            "digest_high": run_sums(shingles, sizes).view("int64"),
            "digest_low": run_sums(splitmix64(shingles), sizes).view("int64"),
            "registers": [row.tobytes() for row in registers],
        }

    schema = (
        "n_shingles bigint, digest_high bigint, digest_low bigint, registers binary"
    )
    return map_texts(texts, sketch_batch, schema)


class _EdgeSearch:
    """Find near-duplicate edges among nodes that share an LSH bucket with another node."""

    def __init__(
        self,
        nodes: DataFrame,
        texts: DataFrame,
        config: SimilarityConfig,
        materializer: _Materializer,
    ):
        self._similarity = config
        self._store = materializer
        self._members = self._store(self._shared_buckets(nodes))
        ids = self._members.select("node")
        ids = F.broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids
        sketches = nodes.join(ids, "node", "left_semi")
        row_number = F.row_number().over(
            Window.partitionBy("node", "key_hash").orderBy("node")
        )
        self._nodes = self._store(
            sketches.join(texts.join(ids, "node", "left_semi"), ["node", "key_hash"])
            .withColumn("copy", row_number)
            .filter("copy = 1")
            .select("node", "n_shingles", "registers", "text")
        )

    def components(self) -> DataFrame:
        """Return the ``component`` of each ``node`` with at least one edge."""
        star_tiles = self._store(self._star_seats())
        star_components = _components_from_edges(self._confirmed_links(star_tiles))
        members = (
            star_tiles.filter("is_right")
            .drop("component")
            .join(star_components, "node", "left")
        )
        members = members.withColumn("component", F.coalesce("component", "node"))
        extra_edges = self._confirmed_links(self._store(self._tile_seats(members)))
        if extra_edges.isEmpty():
            return star_components
        return _components_from_edges(
            extra_edges.union(star_components.select("node", "component"))
        )

    def _shared_buckets(self, nodes: DataFrame) -> DataFrame:
        """Return each node's shared ``buckets`` and its ``centrality``, the sum of their sizes."""
        config = self._similarity
        band_width = choose_band_width(
            config.registers, config.percent / 100, config.miss_rate
        )
        band = F.explode(
            F.sequence(F.lit(0), F.lit(config.registers // band_width - 1))
        )
        band_bytes = F.substring(
            "registers", F.col("band") * 2 * band_width + 1, 2 * band_width
        )
        bucket = F.xxhash64("band", band_bytes).alias("bucket")
        node_buckets = nodes.withColumn("band", band).select("node", bucket)
        shared_buckets = self._store(
            node_buckets.groupBy("bucket").count().filter("count > 1")
        )
        return (
            join_lookup(node_buckets, shared_buckets, ["bucket"], load="count")
            .groupBy("node")
            .agg(
                F.collect_list("bucket").alias("buckets"),
                F.sum("count").alias("centrality"),
            )
        )

    def _star_seats(self) -> DataFrame:
        """Build tiles with a ``centre`` on the left and part of its neighbourhood on the right."""
        members = self._members.select(
            "node", "centrality", F.explode("buckets").alias("bucket")
        )
        centres = members.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node")).alias("best"),
            F.count("*").alias("size"),
        )
        num_blocks = F.ceil(F.col("best.centrality") / (4 * BLOCK_NODES))
        return (
            join_lookup(
                members.drop("centrality"),
                self._store(centres),
                ["bucket"],
                load="size",
            )
            .filter("node != best.node")
            .select(
                F.col("best.node").alias("centre"),
                F.xxhash64("best.node", F.pmod(F.xxhash64("node"), num_blocks)).alias(
                    "tile"
                ),
                F.explode(F.array("best.node", "node")).alias("node"),
            )
            .distinct()
            .selectExpr(
                "*",
                "node component",
                "node = centre is_left",
                "node != centre is_right",
            )
        )

    def _tile_seats(self, members: DataFrame) -> DataFrame:
        """Build tiles covering a neighbourhood's pairs, except within its largest component."""
        members = self._unsettled(members)
        is_oversized = F.col("size") > BLOCK_NODES
        if not (oversized := members.filter(is_oversized)).isEmpty():
            candidates = oversized.join(self._excused(oversized), "node", "left_anti")
            members = self._unsettled(
                members.filter(~is_oversized).unionByName(candidates)
            )

        outer_blocks = F.ceil((F.col("size") - F.col("largest.count")) / BLOCK_NODES)
        inner_blocks = F.ceil(F.col("largest.count") / BLOCK_NODES)
        outside_largest = F.col("component") != F.col("largest.component")
        node_hash = F.xxhash64("node")
        block = F.when(outside_largest, F.pmod(node_hash, outer_blocks)).otherwise(
            outer_blocks + F.pmod(node_hash, inner_blocks)
        )
        other_block = F.col("met") - 1
        return repeat_rows(
            members,
            outer_blocks + F.when(outside_largest, inner_blocks).otherwise(0),
            "met",
        ).select(
            F.xxhash64(
                "centre", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            "node",
            "component",
            (block <= other_block).alias("is_left"),
            (block >= other_block).alias("is_right"),
        )

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return members of multi-component neighbourhoods, adding ``size`` and ``largest``."""
        members = members.select("centre", "node", "component")
        largest = F.max(F.struct("count", "component")).alias("largest")
        multi_component = (
            members.groupBy("centre", "component")
            .count()
            .groupBy("centre")
            .agg(F.sum("count").alias("size"), largest)
            .filter("size > largest.count")
        )
        return self._store(
            join_lookup(members, self._store(multi_component), ["centre"], load="size")
        )

    def _excused(self, members: DataFrame) -> DataFrame:
        """Find nodes to prune: those sharing too few shingles with other components in ``members``."""
        nodes = members.select("node", "component").distinct().join(self._nodes, "node")
        private_counts = count_private_shingles(nodes, self._similarity.shingle_words)
        scaled_limit = (100 - self._similarity.percent) * F.col("n_shingles")
        prunable = self._nodes.join(private_counts, "node").filter(
            100 * F.col("private") > scaled_limit
        )
        return self._store(prunable.select("node"))

    def _confirmed_links(self, tiles: DataFrame) -> DataFrame:
        hot_keys = self._store(find_hot_keys(tiles.groupBy("node").count(), ["node"]))
        candidates = screen(
            salted_join(tiles, self._nodes.drop("text"), hot_keys), self._similarity
        )
        with_texts = salted_join(
            candidates, self._nodes.select("node", "text"), hot_keys
        )
        return self._store(verify_candidates(with_texts, self._similarity).distinct())


def _components_from_edges(edges: DataFrame) -> DataFrame:
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    return connected_components(nodes, edges)
