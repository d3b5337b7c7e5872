"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles, using MinHash LSH.

Documents with identical shingle sets collapse into one *node*. Each node's circulant MinHash signature is split
into bands, and nodes that match on a band share a *bucket*. Candidate pairs in a bucket are verified on the full
sets but never materialized: nodes are compared in *cells* of bounded size, which emit only a spanning forest.

1. A bucket's *pivot* is the node with the largest total size over its shared buckets, typically the original among
   edited copies. A cell holds a pivot and its candidates from all bands, which resolves all those buckets at once.
   A large candidate group is split into tiles with the pivot replicated to each, so a cluster of near-duplicates
   still merges in one pass.
2. Only multi-tile groups that still span several components need a second pass. Nodes that share too few shingles
   with other components are pruned, which eliminates groups that merely have a passage in common. The remaining
   nodes are compared by tile pair, skipping pairs within the group's largest component.

Bucket sizes are not capped. A similar pair is missed only if the two nodes match on no band.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from samecar.llm import corpus
from samecar.llm.kernels import minhash, overlap
from samecar.llm.kernels.parcels import PACKED_RECORDS_SCHEMA
from samecar.operators.components import connected_components, map_to_leaders
from samecar.runtime import broadcast_if_small

# Tiles are also limited by node count, which matters for short texts. Tiles compared pairwise are replicated for
# every pair, so once there are enough for good parallelism, they grow in size rather than in number.
FOLLOWERS_PER_TILE = 128
ENOUGH_TILES = 8
CONTENDERS_PER_TILE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two documents of similarity s are missed with probability (1 - s ** band_size) ** bands: by default one in
    eight million at the threshold, and less above it. A lower `percent` needs smaller bands. `tile_shingles`
    bounds memory use per task.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_size: int = 5
    seed: int = 0
    tile_shingles: int = 500_000


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for every row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one
    shingle; a null or blank text has none and matches nothing. Matches are transitive. Exactly one row per
    component is kept, even if that row is duplicated: the one with the smallest id, with nulls last.
    """
    clustered = _assign_components(corpus.wrap_documents_with_key(docs), similarity)
    return clustered.selectExpr("doc_id", "size AS n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` keeps, with all their columns."""
    keyed_docs = corpus.wrap_documents_with_key(docs)
    duplicate_keys = corpus.materialize_and_release_shuffles(
        _assign_components(keyed_docs, similarity).where("NOT kept").select("key")
    )
    return keyed_docs.join(
        broadcast_if_small(duplicate_keys, duplicate_keys.count()), "key", "left_anti"
    ).select("row.*")


def _assign_components(
    keyed_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sketch_fn = partial(
        minhash.sketch,
        width=similarity.shingle_words,
        bands=similarity.bands,
        band_size=similarity.band_size,
        seed=similarity.seed,
    )
    sketched = keyed_docs.select("key", "doc_id", "text").mapInArrow(
        sketch_fn, from_arrow_schema(minhash.SKETCH_SCHEMA)
    )
    sketches = corpus.materialize_and_release_shuffles(sketched)
    non_empty = sketches.where("size > 0")
    # Rows with identical shingle sets start in the component of their smallest key. Rows without words are singletons.
    exact_groups = corpus.materialize_and_release_shuffles(
        _with_group_totals(
            non_empty.drop("bands"), "digest", F.min("key").alias("component")
        ).drop("digest")
    )
    members = exact_groups.unionByName(
        sketches.where("size = 0").selectExpr(
            "key", "doc_id", "size", "key AS component"
        )
    )
    nodes = non_empty.join(
        exact_groups.where("key = component"), "key", "left_semi"
    ).selectExpr("key AS node", "size", "bands")
    for leaders in _merge_similar(
        nodes, keyed_docs.selectExpr("key AS node", "text"), similarity
    ):
        members = map_to_leaders(members, "component", leaders)
    aggregates = F.min("key").alias("first"), F.min("doc_id").alias("component_id")
    return _with_group_totals(
        corpus.materialize_and_release_shuffles(members), "component", *aggregates
    ).withColumn("kept", F.expr("key = first"))


def _merge_similar(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> list[DataFrame]:
    """Return (`node`, `leader`) mappings that, applied in order, map all connected nodes to the same leader."""
    candidates = corpus.materialize_and_release_shuffles(
        _group_candidates_by_pivot(nodes)
    )
    num_tiles = F.ceil(_tile_count(similarity, FOLLOWERS_PER_TILE)).alias("tiles")
    pivots = corpus.materialize_and_release_shuffles(
        candidates.groupBy("pivot").agg(num_tiles)
    )
    tile_ids_expr = (
        "if(node = pivot, sequence(0, tiles - 1), array(pmod(xxhash64(node), tiles)))"
    )
    tiled = candidates.join(pivots, "pivot").selectExpr(
        "pivot", "node", f"explode({tile_ids_expr}) AS tile"
    )
    cells = tiled.selectExpr(
        "xxhash64(pivot, tile) AS cell", "node", "node AS component"
    )
    leaders = _leaders(cells, texts, similarity)

    multi_tile_groups = candidates.join(
        pivots.where("tiles > 1"), "pivot", "left_semi"
    ).selectExpr("*", "node AS component")
    unresolved = _filter_multi_component_groups(
        map_to_leaders(multi_tile_groups, "component", leaders)
    )
    if unresolved.isEmpty():
        return [leaders]
    viable_candidates = corpus.materialize_and_release_shuffles(
        _filter_by_overlap(unresolved, texts, similarity)
    )
    return [
        leaders,
        _leaders(_build_tile_pairs(viable_candidates, similarity), texts, similarity),
    ]


def _group_candidates_by_pivot(nodes: DataFrame) -> DataFrame:
    """Return each `pivot` with every `node` (and its `size`) in that pivot's buckets, including the pivot itself."""
    members = nodes.selectExpr("explode(bands) AS bucket", "node", "size")
    collisions = _with_group_totals(
        members, "bucket", F.count("*").alias("members"), having="members > 1"
    )
    scored = corpus.materialize_and_release_shuffles(
        collisions.selectExpr(
            *members.columns, "sum(members) OVER (PARTITION BY node) AS company"
        )
    )
    pivot = F.expr("max_by(node, struct(company, -size, node)) AS pivot")
    return (
        _with_group_totals(scored, "bucket", pivot)
        .select("pivot", "node", "size")
        .distinct()
    )


def _filter_multi_component_groups(members: DataFrame) -> DataFrame:
    """Keep the pivot groups that span several components, and add each group's minimum size as `least_size`."""
    aggregates = F.expr("min(component) < max(component) AS is_mixed"), F.min(
        "size"
    ).alias("least_size")
    return corpus.materialize_and_release_shuffles(
        _with_group_totals(
            corpus.materialize_and_release_shuffles(members),
            "pivot",
            *aggregates,
            having="is_mixed",
        )
    )


def _filter_by_overlap(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that share enough shingles with other components to possibly reach the similarity threshold."""
    nodes = members.select("node", "component", "size").distinct()
    num_tiles = nodes.agg(F.ceil(_tile_count(similarity, CONTENDERS_PER_TILE))).first()[
        0
    ]
    tiled = _with_texts(
        nodes.selectExpr(
            "node", "component", f"pmod(xxhash64(node), {num_tiles}) AS tile"
        ),
        texts,
    )
    request_fn, response_fn, count_fn = overlap.make_overlap_stages(
        similarity.shingle_words, num_tiles
    )
    requests = (
        tiled.groupBy("tile")
        .applyInArrow(request_fn, from_arrow_schema(PACKED_RECORDS_SCHEMA))
        .groupBy("address")
    )
    responses = requests.applyInArrow(
        response_fn, from_arrow_schema(PACKED_RECORDS_SCHEMA)
    ).groupBy("address")
    overlap_counts = (
        tiled.groupBy("tile")
        .cogroup(responses)
        .applyInArrow(count_fn, from_arrow_schema(overlap.OVERLAP_SCHEMA))
    )
    min_union_expr = "size + greatest(least_size - common, 0)"
    return members.join(overlap_counts, "node").where(
        f"100 * common >= {similarity.percent} * ({min_union_expr})"
    )


def _build_tile_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return cells that cover every pair in a pivot group, except pairs within its largest component.

    The other components are hashed to tiles 0 to `outer_tiles` - 1, and the largest to the next `main_tiles` tiles.
    """
    load = _tile_count(similarity, CONTENDERS_PER_TILE).alias("load")
    component_stats = members.groupBy("pivot", "component").agg(
        load, F.count("*").alias("nodes")
    )
    largest = "max(struct(load, nodes, component))"
    num_tiles_expr = f"ceil(greatest({{}}, least(({{}}) / {FOLLOWERS_PER_TILE}, {ENOUGH_TILES})))".format
    layout = component_stats.groupBy("pivot").agg(
        F.expr(f"{largest}.component").alias("main"),
        F.expr(num_tiles_expr(f"{largest}.load", f"{largest}.nodes")).alias(
            "main_tiles"
        ),
        F.expr(
            num_tiles_expr(
                f"sum(load) - {largest}.load", f"sum(nodes) - {largest}.nodes"
            )
        ).alias("outer_tiles"),
    )
    tile_expr = "if(component = main, outer_tiles + pmod(xxhash64(node), main_tiles), pmod(xxhash64(node), outer_tiles))"
    paired_tiles_expr = (
        "sequence(0, outer_tiles - 1 + if(component = main, 0, main_tiles))"
    )
    return (
        members.join(
            corpus.materialize_and_release_shuffles(layout.where("outer_tiles > 0")),
            "pivot",
        )
        .selectExpr(
            "pivot",
            "node",
            "component",
            f"{tile_expr} AS tile",
            f"explode({paired_tiles_expr}) AS other",
        )
        .selectExpr(
            "xxhash64(pivot, least(tile, other), greatest(tile, other)) AS cell",
            "node",
            "component",
        )
    )


def _leaders(
    cells: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the nodes within each `cell`, and return a `leader` for each component that is connected to another."""
    partitioned = (
        _with_texts(cells, texts)
        .drop("node")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    link_fn = partial(
        minhash.link_cells, width=similarity.shingle_words, percent=similarity.percent
    )
    return connected_components(
        corpus.materialize_and_release_shuffles(
            partitioned.mapInArrow(link_fn, from_arrow_schema(minhash.LINK_SCHEMA))
        )
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    nodes = corpus.materialize_and_release_shuffles(nodes)
    return texts.join(broadcast_if_small(nodes, nodes.count()), "node")


def _with_group_totals(
    df: DataFrame, key: str, *aggregates: Column, having: str = "true"
) -> DataFrame:
    """Join each row with its group's `aggregates`, keeping the groups that satisfy `having`. `key` may be skewed.

    The aggregates are materialized first, because Spark's skew join optimization only applies when both sides of
    the join are plain shuffles.
    """
    return df.join(
        corpus.materialize_and_release_shuffles(
            df.groupBy(key).agg(*aggregates).where(having)
        ),
        key,
    )


def _tile_count(similarity: SimilarityConfig, nodes_per_tile: int) -> Column:
    """Return an aggregate expression for the fractional number of tiles that a group of nodes needs."""
    return F.greatest(
        F.sum("size") / similarity.tile_shingles, F.count("*") / nodes_per_tile
    )
