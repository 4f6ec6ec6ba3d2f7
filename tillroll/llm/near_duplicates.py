"""Cluster near-duplicate documents using LSH on HyperMinHash sketches, verified against full shingle sets.

Exact duplicates (documents with the same words) are linked first, and only one representative is processed
further. Documents that share an LSH bucket are candidates. Candidate pairs are never materialised: texts are
grouped into tiles of bounded size, where ``link_similar`` estimates and verifies similarity and returns at most
one link per text. There are two passes.

1. Candidates are partitioned into blocks with their neighbours, and each block also receives the pivot (smallest
   id) of each of its buckets. This is linear, and resolves small groups as well as large groups of true duplicates.
2. Buckets that still span multiple components and multiple blocks are unresolved. Documents with too many unique
   shingles to reach the threshold are pruned, which empties buckets caused only by boilerplate. The remaining
   blocks are compared pairwise, except that a large component is never compared with itself.

Bucket sizes are not capped, so every candidate pair is accounted for.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    pmod,
    xxhash64,
    zeroifnull,
)

from tillroll.functions.columns import alias_columns
from tillroll.llm import hyperminhash
from tillroll.llm.arrays import run_start_mask
from tillroll.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    estimate_num_partitions,
)
from tillroll.llm.occurrences import SHARD_BYTES, Entries, match_occurrences
from tillroll.llm.shingles import Shingles, link_similar
from tillroll.llm.tasks import Columns, map_groups, map_texts
from tillroll.operators.combine import broadcast_if_small, join_summary
from tillroll.operators.components import find_component_roots
from tillroll.session import SKEW_SETTINGS, set_default_configs
from tillroll.sources.scratch import Workspace, materialize

BLOCK_SHINGLES = 200_000
DOCUMENT_WEIGHT = 200
"""Per-document overhead added to the shingle count, which limits a block to roughly a thousand documents."""


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

    Two documents are linked if the Jaccard similarity of their shingle sets (see ``Shingles``) is at least the
    threshold. There are no false positives; a link exactly at the threshold is missed with a probability of about
    1 in 100,000 or less.

    A null or blank text has no shingles and no links. Rows with a null id are dropped and duplicate ids count once
    (see ``deduplicate_by_id``). Other columns are ignored.
    """
    return _cluster_texts(
        deduplicate_by_id(select_id_and_text(docs)),
        threshold,
        shingle_words,
        block_shingles,
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the row with the smallest id in each group from ``find_near_duplicate_groups``, unchanged."""
    unique_docs = deduplicate_by_id(docs)
    groups = _cluster_texts(
        select_id_and_text(unique_docs), threshold, shingle_words, block_shingles
    )
    duplicates = groups.filter("doc_id <> component_id").select("doc_id")
    return unique_docs.join(
        broadcast_if_small(duplicates),
        unique_docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _cluster_texts(
    texts: DataFrame, threshold: float, shingle_words: int, block_shingles: int
) -> DataFrame:
    hyperminhash.choose_lsh_params(threshold)
    spark = texts.sparkSession
    set_default_configs(spark, SKEW_SETTINGS)
    with Workspace(spark) as workspace:
        sketch_batch = partial(
            _compute_sketches, threshold=threshold, width=shingle_words
        )
        sketches = workspace.keep(
            map_texts(
                texts,
                sketch_batch,
                "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
            )
        )
        non_empty = sketches.filter("n_shingles > 0")
        exact_duplicates = workspace.keep(_find_exact_duplicates(non_empty))
        originals = non_empty.join(
            broadcast_if_small(exact_duplicates.select("doc_id")), "doc_id", "left_anti"
        )
        candidates = workspace.keep(
            _assign_blocks(_find_candidates(originals, workspace), block_shingles)
        )
        candidate_texts = workspace.keep(
            texts.join(
                broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
            )
        )

        def find_links(tile_assignments: DataFrame) -> DataFrame:
            link_tile = partial(
                _link_similar_in_tile, threshold=threshold, width=shingle_words
            )
            tiles = tile_assignments.join(candidate_texts.hint("merge"), "doc_id")
            return map_groups(tiles, ["tile"], link_tile, "node bigint, root bigint")

        roots = find_component_roots(find_links(_build_pivot_tiles(candidates)))
        unresolved = workspace.keep(_find_unresolved_buckets(candidates, roots))
        if not unresolved.isEmpty():
            eligible = workspace.keep(
                _filter_by_shingle_overlap(
                    unresolved, candidate_texts, threshold, shingle_words
                )
            )
            new_links = workspace.keep(
                find_links(_build_block_pair_tiles(eligible, block_shingles, workspace))
            )
            if not new_links.isEmpty():
                roots = find_component_roots(roots.union(new_links))
        nodes = sketches.join(exact_duplicates, "doc_id", "left").select(
            "doc_id", "n_shingles", coalesce("original", "doc_id").alias("node")
        )
        clustered = nodes.join(roots, "node", "left")
        return materialize(
            clustered.select(
                "doc_id", "n_shingles", coalesce("root", "node").alias("component_id")
            )
        )


def _compute_sketches(docs: pa.RecordBatch, threshold: float, width: int) -> Columns:
    shingles = Shingles(docs["text"], width)
    keys = hyperminhash.band_keys(shingles.registers(), threshold)
    return {
        "doc_id": docs["doc_id"],
        "n_shingles": shingles.set_sizes(),
        "digest": shingles.digests(),
        "buckets": pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]),
    }


def _link_similar_in_tile(tile: pa.Table, threshold: float, width: int) -> Columns:
    old_components = tile["component"].to_numpy()
    new_components = link_similar(
        Shingles(tile["text"].combine_chunks(), width), old_components, threshold
    )
    changed = np.flatnonzero(old_components != new_components)
    nodes, first_indices = np.unique(old_components[changed], return_index=True)
    return {"node": nodes, "root": new_components[changed[first_indices]]}


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each exact duplicate to its ``original``, the smallest id among documents with the same words."""
    originals = _min_id_per_duplicate_key(sketches, "digest", "original")
    duplicates = join_summary(
        sketches.select("doc_id", "digest"), originals, ["digest"]
    )
    return duplicates.filter("doc_id <> original").select("doc_id", "original")


def _min_id_per_duplicate_key(rows: DataFrame, key: str, name: str) -> DataFrame:
    id_bounds = rows.groupBy(key).agg(
        F.min("doc_id").alias(name), F.max("doc_id").alias("largest")
    )
    return id_bounds.filter(col(name) < col("largest")).select(key, name)


def _find_candidates(sketches: DataFrame, workspace: Workspace) -> DataFrame:
    """Return documents in shared buckets, with their ``pivots`` and the ``buckets`` where they are not the pivot.

    ``home`` is a document's smallest pivot. Similar documents usually share it, so it serves as the blocking key.
    """
    banded = sketches.select("doc_id", "n_shingles", explode("buckets").alias("bucket"))
    pivots = workspace.keep(_min_id_per_duplicate_key(banded, "bucket", "pivot"))
    doc_aggs = alias_columns(
        weight=F.max("n_shingles") + DOCUMENT_WEIGHT,
        home="min(pivot)",
        pivots="collect_set(pivot)",
        buckets="collect_list(IF(doc_id <> pivot, bucket, NULL))",
    )
    return workspace.keep(
        banded.join(broadcast_if_small(pivots), "bucket")
        .groupBy("doc_id")
        .agg(*doc_aggs)
    )


def _assign_blocks(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each ``home`` group into as many blocks as its total weight requires."""
    block_counts = candidates.groupBy("home").agg(
        ceil(F.sum("weight") / block_shingles).alias("parts")
    )
    block = xxhash64("home", pmod(xxhash64("doc_id"), "parts"))
    return (
        join_summary(candidates, block_counts, ["home"])
        .withColumn("block", block)
        .drop("home", "parts")
    )


def _build_pivot_tiles(placed: DataFrame) -> DataFrame:
    tile_assignments = placed.selectExpr(
        "block AS tile", "explode(array_append(pivots, doc_id)) AS doc_id"
    ).distinct()
    return tile_assignments.withColumn("component", col("doc_id"))


def _find_unresolved_buckets(placed: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each document's ``buckets`` that may hold a candidate from another component not yet compared with it."""
    members = placed.join(roots, expr("doc_id = node"), "left").selectExpr(
        "doc_id",
        "weight",
        "block",
        "coalesce(root, doc_id) AS component",
        "explode(buckets) AS bucket",
    )
    bucket_aggs = alias_columns(
        home="min(doc_id)",
        mixed="min(block) < max(block) AND min(component) < max(component)",
    )
    unresolved = (
        members.groupBy("bucket").agg(*bucket_aggs).filter("mixed").drop("mixed")
    )
    doc_aggs = alias_columns(home="min(home)", buckets="collect_list(bucket)")
    unresolved_members = join_summary(members.hint("merge"), unresolved, ["bucket"])
    return unresolved_members.groupBy("doc_id", "weight", "component").agg(*doc_aggs)


def _filter_by_shingle_overlap(
    unresolved: DataFrame, texts: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Keep documents that share at least ``threshold`` of their shingles with the other documents combined."""

    def emit_at_most_two_per_shingle(docs: pa.RecordBatch) -> Entries:
        doc_indices, hashes = Shingles(docs["text"], width).distinct()
        order = np.argsort(hashes)
        is_first = run_start_mask(hashes[order])
        selected = order[is_first | np.roll(is_first, 1)]
        return {
            "key": hashes[selected],
            "doc_id": docs["doc_id"].to_numpy()[doc_indices[selected]],
        }

    def count_unshared(shingles: Entries) -> Columns:
        _, indices, freqs = np.unique(
            shingles["key"], return_index=True, return_counts=True
        )
        return dict(
            zip(
                ("doc_id", "own"),
                np.unique(shingles["doc_id"][indices[freqs == 1]], return_counts=True),
            )
        )

    unresolved_texts = texts.join(unresolved, "doc_id", "left_semi")
    num_shards = estimate_num_partitions(unresolved_texts, SHARD_BYTES)
    counts = match_occurrences(
        unresolved_texts,
        emit_at_most_two_per_shingle,
        {},
        count_unshared,
        "doc_id bigint, own int",
        num_shards,
    )
    num_shingles = col("weight") - DOCUMENT_WEIGHT
    with_counts = unresolved.join(
        counts.groupBy("doc_id").agg(F.sum("own").alias("own")), "doc_id", "left"
    )
    return with_counts.filter(
        (num_shingles - zeroifnull("own")) / num_shingles >= threshold
    ).drop("own")


def _build_block_pair_tiles(
    unresolved: DataFrame, block_shingles: int, workspace: Workspace
) -> DataFrame:
    """Assign each document to one tile for every block it must be compared with.

    A component larger than one block gets its own ``side`` and dedicated blocks, which are compared only with
    blocks outside that side.
    """
    weights = unresolved.groupBy("component").agg(F.sum("weight").alias("total"))
    large_components = weights.filter(col("total") > block_shingles).selectExpr(
        "component", "component AS side"
    )
    with_side = join_summary(unresolved, large_components, ["component"], "left")
    with_blocking_key = with_side.withColumn(
        "home", expr("IF(side IS NULL, home, xxhash64(side))")
    )
    with_block = workspace.keep(_assign_blocks(with_blocking_key, block_shingles))
    members = with_block.selectExpr(
        "doc_id", "component", "block", "side", "explode(buckets) AS bucket"
    ).withColumn("camp", xxhash64("bucket", "side"))
    bucket_sides = members.select("bucket", "side", "camp").distinct()
    bucket_blocks = members.selectExpr(
        "bucket", "side AS other_side", "block AS other"
    ).distinct()
    side_block_pairs = bucket_sides.join(bucket_blocks.hint("merge"), "bucket").filter(
        "(side = other_side) IS NOT TRUE"
    )
    blocks_to_compare = side_block_pairs.select("camp", "other")
    comparisons = members.join(blocks_to_compare.hint("merge"), "camp")
    tile = xxhash64(least("block", "other"), greatest("block", "other")).alias("tile")
    return comparisons.select(tile, "doc_id", "component").distinct()
