"""Find the remaining near-duplicates in LSH buckets that pivot comparison left unresolved.

A bucket is open while its nodes span more than one component. Every candidate in it is considered,
but no task holds more than one tile (a bounded partition of the candidate pairs) at a time:

1. In an oversized bucket, a node is pruned if too few of its shingles occur outside its own
   component. This bound is exact and eliminates buckets caused by widely shared boilerplate.
2. Nodes are partitioned into bounded-size blocks by their closest pivot. The remaining buckets are
   split into tiles, where signatures determine which blocks each node must probe.
3. Within a block, each probe node is compared on full shingle sets with the build nodes that pass
   the signature filter. Only edges that merge two previously separate components are emitted.

In column names, ``guest`` refers to the probe side and ``host`` to the build side.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tagtide.llm.batches import expand_ranges
from tagtide.llm.joins import join_with_prefilter
from tagtide.llm.minhash import SimilarityConfig, signature_matrix
from tagtide.operators.distribution import join_with_adaptive_skew
from tagtide.storage.workspace import materialize, stored_result

CROWD = 256
NODES_PER_TILE = 512
SHINGLES_PER_BLOCK = 1 << 18


@stored_result
def remaining_links(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(src, dst)`` edges connecting all components with similar nodes in a shared bucket.

    ``members`` has columns ``(node, component, home, n_shingles, signature, buckets)``, where nodes
    with the same ``home`` tend to be similar. ``texts`` has columns ``(node, text)``.
    """
    memberships = _get_open_bucket_members(
        members.withColumn("bucket", explode("buckets")).drop("buckets")
    )
    if not memberships.where(col("size") > CROWD).isEmpty():
        memberships = _get_open_bucket_members(
            _prune_bucket_members(memberships, texts, similarity)
        )
    nodes = members.join(memberships.select("node"), "node", "semi")
    block_counts = nodes.groupBy("home").agg(_required_block_count().alias("parts"))
    block = xxhash64("home", pmod(xxhash64("node"), "parts"))
    build_nodes = materialize(
        join_with_adaptive_skew(nodes, block_counts, "home").select(
            "node", "component", "n_shingles", "signature", block.alias("block")
        )
    )
    probes = _find_candidate_blocks(
        memberships.join(build_nodes.select("node", "block"), "node"), similarity
    )
    return _find_edges_in_blocks(materialize(probes), build_nodes, texts, similarity)


def _parts(size: Column, max_part_size: int) -> Column:
    return ceil(size / max_part_size).cast("int")


def _required_block_count() -> Column:
    """Return the number of blocks a group needs to bound both shingles and nodes per block."""
    blocks_by_shingles = _parts(F.sum("n_shingles"), SHINGLES_PER_BLOCK)
    return greatest(blocks_by_shingles, _parts(count("*"), NODES_PER_TILE))


def _get_open_bucket_members(memberships: DataFrame) -> DataFrame:
    """Return the memberships of open buckets, joined with per-bucket statistics.

    ``main`` is the component of a pseudo-randomly sampled node, so it is most likely the largest.
    Only nodes outside it need to probe for matches.
    """
    memberships = memberships.select(
        "bucket", "node", "component", "n_shingles", "signature"
    )
    bucket_stats = (
        memberships.groupBy("bucket")
        .agg(
            (F.min("component") != F.max("component")).alias("is_open"),
            count("*").alias("size"),
            F.min("n_shingles").alias("smallest_set"),
            min_by("component", xxhash64("node", "bucket")).alias("main"),
        )
        .where("is_open")
    )
    return materialize(join_with_adaptive_skew(memberships, bucket_stats, "bucket"))


def _prune_bucket_members(
    memberships: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members of oversized buckets that cannot match any node in another component."""

    @arrow_udf("array<long>")
    def compute_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(
            (similarity.shingles(text.as_py()) for text in batch), pa.list_(pa.int64())
        )

    is_oversized = col("size") > CROWD
    nodes_to_check = (
        memberships.where(is_oversized)
        .select("node", xxhash64("component").alias("side"))
        .distinct()
    )
    shingle_sets = materialize(
        join_with_prefilter(texts, materialize(nodes_to_check), "node").select(
            "node", "side", compute_shingles("text").alias("shingles")
        )
    )
    occurrences = shingle_sets.select(
        "node", "side", explode("shingles").alias("shingle")
    )
    shared_shingles = (
        occurrences.groupBy("shingle")
        .agg((F.min("side") != F.max("side")).alias("spans"))
        .where("spans")
    )
    shared_counts = (
        join_with_adaptive_skew(occurrences, shared_shingles, "shingle")
        .groupBy("node")
        .count()
    )
    # Upper bound: the best match has all these shingles and is as small as the bucket allows.
    max_overlap = zeroifnull("count")
    can_match = similarity.are_alike(
        max_overlap, col("n_shingles"), greatest(max_overlap, "smallest_set")
    )
    return memberships.join(shared_counts, "node", "left").where(
        ~is_oversized | can_match
    )


def _assign_tiles(
    probe_nodes: DataFrame, build_nodes: DataFrame, key: str
) -> DataFrame:
    """Union both sides, replicating rows so each probe/build pair per ``key`` shares a ``tile``.

    Every input row must carry the ``guest_parts`` and ``host_parts`` counts for its key.
    """

    def partition_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        partitioned = df.withColumn(side, pmod(F.hash("node", key), f"{side}_parts"))
        other_parts = explode(sequence(lit(0), col(f"{other_side}_parts") - 1))
        return partitioned.withColumn(other_side, other_parts).withColumn(
            "is_guest", lit(side == "guest")
        )

    combined = partition_and_replicate(probe_nodes, "guest", "host").unionByName(
        partition_and_replicate(build_nodes, "host", "guest")
    )
    tiled = combined.withColumn("tile", xxhash64(key, "guest", "host"))
    return tiled.drop("guest", "host", "guest_parts", "host_parts")


def _apply_per_tile(
    tiles: DataFrame,
    func: Callable[[SimilarityConfig, pa.Table], pa.Table],
    similarity: SimilarityConfig,
    schema: StructType,
) -> DataFrame:
    def process_tile(tile: pa.Table) -> pa.Table:
        return func(similarity, tile)

    return tiles.groupBy("tile").applyInArrow(process_tile, schema)


def _split_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's probe row indices, build row indices and integer component labels."""
    is_probe = tile["is_guest"].to_numpy()
    fields = [field.to_numpy() for field in tile["component"].flatten()]
    _, components = np.unique(np.column_stack(fields), axis=0, return_inverse=True)
    return np.flatnonzero(is_probe), np.flatnonzero(~is_probe), components


def _find_candidate_blocks(
    memberships: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, n_shingles, block)`` for each block in which a node has a signature match."""
    is_probe = col("component") != col("main")
    part_counts = memberships.groupBy("bucket").agg(
        _parts(count_if(is_probe), NODES_PER_TILE).alias("guest_parts"),
        _parts(count("*"), NODES_PER_TILE).alias("host_parts"),
    )
    with_part_counts = join_with_adaptive_skew(memberships, part_counts, "bucket")
    tiles = _assign_tiles(with_part_counts.where(is_probe), with_part_counts, "bucket")
    schema = memberships.select("node", "n_shingles", "block").schema
    return _apply_per_tile(tiles, _screen_tile, similarity, schema).distinct()


def _screen_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    probe_rows, build_rows, components = _split_tile_sides(tile)
    signatures = signature_matrix(tile["signature"])
    left, right = np.nonzero(components[probe_rows, None] != components[build_rows])
    probe_rows, build_rows = similarity.survivors(
        signatures, signatures, probe_rows[left], build_rows[right]
    )
    probes = np.unique(
        np.column_stack([probe_rows, tile["block"].to_numpy()[build_rows]]), axis=0
    )
    probe_nodes = tile.select(["node", "n_shingles"]).take(probes[:, 0])
    return probe_nodes.append_column("block", pa.array(probes[:, 1]))


def _find_edges_in_blocks(
    probes: DataFrame,
    build_nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    part_counts = materialize(
        probes.groupBy("block").agg(
            _required_block_count().alias("guest_parts"), lit(1).alias("host_parts")
        )
    )
    probe_nodes = (
        probes.select("node", "block")
        .join(part_counts, "block")
        .join(build_nodes.drop("block"), "node")
    )
    tiles = materialize(
        _assign_tiles(probe_nodes, build_nodes.join(part_counts, "block"), "block")
    )
    schema = build_nodes.select(
        col("component").alias("src"), col("component").alias("dst")
    ).schema
    return _apply_per_tile(
        join_with_prefilter(texts, tiles, "node"),
        _verify_tile_pairs,
        similarity,
        schema,
    )


def _verify_tile_pairs(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    probe_rows, build_rows, components = _split_tile_sides(tile)
    signatures = signature_matrix(tile["signature"])
    shingle_sets = [similarity.shingles(text) for text in tile["text"].to_pylist()]
    sizes = np.array(list(map(len, shingle_sets)))
    offsets = np.cumsum(sizes) - sizes
    shingle_ids, unique_shingles = pd.factorize(np.concatenate(shingle_sets))
    in_probe = np.zeros(len(unique_shingles), bool)
    edges = []
    for probe in probe_rows:
        unmerged = build_rows[components[build_rows] != components[probe]]
        _, candidates = similarity.survivors(
            signatures, signatures, np.full(len(unmerged), probe), unmerged
        )
        probe_shingles = shingle_ids[offsets[probe] : offsets[probe] + sizes[probe]]
        candidate_indices, positions = expand_ranges(
            offsets[candidates], sizes[candidates]
        )
        in_probe[probe_shingles] = True
        overlaps = np.bincount(
            candidate_indices[in_probe[shingle_ids[positions]]],
            minlength=len(candidates),
        )
        in_probe[probe_shingles] = False
        for match in candidates[
            similarity.are_alike(overlaps, sizes[probe], sizes[candidates])
        ]:
            if components[match] != components[probe]:
                edges.append((probe, match))
                components[components == components[match]] = components[probe]
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        [tile["component"].take(rows) for rows in endpoints], ["src", "dst"]
    )
