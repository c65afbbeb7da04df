"""Near-duplicate detection using a Jaccard similarity self-join on word shingles and connected components.

1. Prune documents with too many unique shingles to match any other, and deduplicate identical shingle sets.
2. Order shingles globally, rarest first, so that any two similar sets share a shingle in their prefixes.
3. Group sets by the anchors of their prefix shingles, where a shingle's *anchor* is the lowest document id containing
   it. Similar sets share an anchor. Near duplicates have the same few anchors regardless of length, so each set is
   replicated only a few times in the shuffle.
4. Join the sets within each anchor using a prefix tree, in tiles of bounded size.

Matching pairs are never shuffled: each tile returns per-set link counts, or just enough edges to connect its
components. Shingles are identified by 64-bit hashes, truncated to 56 bits in the prefix trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    log2,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from custlake.config import quoted
from custlake.llm.arrays import flatten_lists, unflatten_lists, lengths_to_offsets
from custlake.llm.prefix_tree import SetIndex, find_similar_sets
from custlake.llm.recurrence import POOL_BYTES, Windows, map_recurring_windows
from custlake.llm.tasks import row_hash, store
from custlake.operators.graphs import connected_components
from custlake.operators.naming import make_unique_column_name
from custlake.operators.skew import lookup_join
from custlake.sinks.files import WriteResult

BLOCK_SHINGLES = 128_000
# Minimum weight of a set, in shingles. This bounds the number of sets per block.
MIN_WEIGHT = 1000
# Block size multiplier for cross-block joins. Larger blocks reduce how often each set is replicated.
CROSS_BLOCK_FACTOR = 4

_SETS_SCHEMA = "doc_id long, n_shingles long, digest binary, shingles array<long>"


class _PreparedSets(NamedTuple):
    """Inputs to the similarity join.

    ``documents`` has one row per document, ``classes`` one per distinct candidate set, and ``members`` one per
    candidate set and anchor.
    """

    documents: DataFrame
    classes: DataFrame
    members: DataFrame
    threshold: Fraction


def find_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    pool_bytes: int = POOL_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its near-duplicate group.

    A shingle set contains the distinct n-grams of ``width`` words after ASCII lowercasing; a shorter text is a single
    shingle. Null or blank text has an empty set and no links. Rows sharing an id are treated as one document with the
    union of their links. A row with a null id has no links and no component.

    ``count_links`` adds ``n_links`` as in :func:`count_near_duplicates`, reusing the same shingle sets.
    """
    prepared = _prepare_sets(docs, width, threshold, pool_bytes)
    components = _find_components(prepared, block_shingles).toDF("doc_id", "root")
    doc_stats = (
        _with_link_counts(prepared, block_shingles)
        if count_links
        else prepared.documents
    )
    count_cols = ["n_links"] if count_links else []
    labelled = lookup_join(
        doc_stats.select("doc_id", "n_shingles", *count_cols),
        components,
        "doc_id",
        "left",
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        *count_cols,
    )


def count_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    pool_bytes: int = POOL_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows that are near duplicates of it.

    Matching follows :func:`find_duplicate_groups`. Unlike grouping, counting must compare every pair of near
    duplicates; these comparisons are distributed across the cluster in tiles.
    """
    return _with_link_counts(
        _prepare_sets(docs, width, threshold, pool_bytes), block_shingles
    ).select("doc_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest id in each group from :func:`find_duplicate_groups`, preserving all columns.

    Rows with the same id and text are deduplicated. Otherwise, rows with a null id or no words are all kept.
    """
    id_counts = (
        find_duplicate_groups(docs, width, threshold)
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_near_duplicate = col("component_id") < col("doc_id")
    is_repeated_id = col("count") > 1
    duplicates = store(
        id_counts.filter(is_near_duplicate | is_repeated_id),
        "duplicates",
        repeated_ids=count_if(is_repeated_id),
    )
    deduplicated = lookup_join(
        docs,
        duplicates.read().filter(is_near_duplicate).select("doc_id"),
        "doc_id",
        "left_anti",
    )
    # Deduplicating rows sorts and shuffles their text, so skip it when ids are unique.
    if duplicates.metrics["repeated_ids"]:
        hash_col = make_unique_column_name(docs, "row_hash")
        deduplicated = deduplicated.withColumn(hash_col, row_hash()).dropDuplicates(
            ["doc_id", hash_col]
        )
    return deduplicated.select(*map(quoted, docs.columns))


def _prepare_sets(
    docs: DataFrame, width: int, threshold: float, pool_bytes: int
) -> _PreparedSets:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    build_sets = partial(_build_shingle_sets, exact_threshold)
    shingle_sets = map_recurring_windows(
        docs, width, build_sets, _SETS_SCHEMA, as_shingles=True, pool_bytes=pool_bytes
    )
    documents = store(shingle_sets, "shingle_sets").read()
    by_digest = documents.filter(isnotnull("digest")).groupBy(
        "digest", F.hash("digest").alias("set_id")
    )
    distinct_sets = by_digest.agg(
        F.min("doc_id").alias("node"),
        count("*").alias("copies"),
        first("shingles").alias("shingles"),
    )
    distinct_sets = store(distinct_sets, "distinct_sets").read()
    return _PreparedSets(
        documents,
        distinct_sets,
        _build_prefix_index(distinct_sets, exact_threshold),
        exact_threshold,
    )


def _build_shingle_sets(
    threshold: Fraction, pool: pa.Table, windows: Windows
) -> pa.Table:
    """Return each document's shingle count, plus its set and digest if enough shingles may recur for it to match."""
    sizes, digests, shingle_sets = [], [], []
    bounds = pairwise(np.searchsorted(windows.rows, np.arange(len(pool) + 1)))
    for has_id, (start, stop) in zip(pool["doc_id"].is_valid().to_pylist(), bounds):
        shingles, first_indices = np.unique(
            windows.hashes[start:stop].view(np.int64), return_index=True
        )
        n_shared = np.count_nonzero(windows.recurs[start + first_indices])
        is_candidate = (
            has_id
            and n_shared
            and n_shared * threshold.denominator >= len(shingles) * threshold.numerator
        )
        sizes.append(len(shingles))
        digests.append(
            xxhash.xxh3_128_digest(shingles.tobytes()) if is_candidate else None
        )
        shingle_sets.append(shingles if is_candidate else shingles[:0])
    list_array = unflatten_lists(
        np.concatenate(shingle_sets),
        lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
    )
    return pa.table(
        {
            "doc_id": pool["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shingles": list_array,
        }
    )


def _build_prefix_index(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and distinct ``anchor`` among the ``anchors`` of its prefix shingles.

    Each shingle is re-encoded with its log set frequency in the top byte, so an ascending sort puts the rarest first.
    """
    key_cols = ["node", "set_id", "copies"]
    exploded = distinct_sets.select(*key_cols, explode("shingles").alias("shingle"))
    frequencies = exploded.groupBy("shingle").agg(
        count("*").alias("sets"), F.min("node").alias("anchor")
    )
    with_frequency = lookup_join(
        exploded, frequencies.filter(col("sets") > 1), "shingle", "left"
    )
    log_frequency = coalesce(floor(2 * log2("sets")), lit(0))
    rank = shiftleft(log_frequency, 56) + shiftrightunsigned("shingle", 8)
    entries = sort_array(collect_list(struct(rank.alias("rank"), "anchor")))
    sorted_sets = with_frequency.groupBy(key_cols).agg(
        entries.alias("entries"), count("*").alias("size")
    )

    max_unmatched = expr(
        f"size * {threshold.denominator - threshold.numerator} div {threshold.denominator}"
    )
    with_anchors = sorted_sets.select(
        *key_cols,
        greatest("size", lit(MIN_WEIGHT)).alias("weight"),
        col("entries.rank").alias("shingles"),
        F.slice("entries.anchor", 1, (max_unmatched + 1).cast("int")).alias("anchors"),
    )
    materialized = store(with_anchors, "ordered_sets").read()
    return materialized.withColumn(
        "anchor", explode(array_distinct(array_compact("anchors")))
    )


def _find_components(prepared: _PreparedSets, block_shingles: int) -> DataFrame:
    """Map each linked ``node`` to the ``root`` of its connected component.

    Sets are first joined within blocks. A cross-block join then finds matches only for sets still outside their
    anchor's largest component, so a large cluster of near duplicates takes linear time.
    """
    documents, distinct_sets, prefix_index, threshold = prepared

    def materialize_edges(tiles: DataFrame) -> WriteResult:
        return store(
            _join_tiles(
                tiles, partial(_find_spanning_edges, threshold), "one long, other long"
            ),
            "links",
        )

    n_blocks = ceil(F.sum("weight") / block_shingles)
    anchors = prefix_index.groupBy("anchor").agg(
        n_blocks.alias("blocks"), count("*").alias("sets")
    )
    anchors = store(
        anchors.filter(col("sets") > 1).drop("sets"),
        "anchors",
        most_blocks=F.max("blocks"),
    )

    # Hash a skewed anchor's sets into blocks twice, with different salts, so that the overlap connects the blocks.
    candidates = lookup_join(prefix_index, anchors.read(), "anchor")
    salted = candidates.withColumn(
        "deal", explode(sequence(lit(0), (col("blocks") > 1).cast("int")))
    )
    edges = materialize_edges(
        _build_tiles(
            salted,
            col("deal"),
            _block_id("blocks", col("deal")),
            stored=True,
            probing=True,
        )
    )
    exact_matches = lookup_join(
        documents.select("digest", "doc_id"),
        distinct_sets.select("digest", "node"),
        "digest",
    )
    components = connected_components(exact_matches.drop("digest").union(edges.read()))
    if (anchors.metrics["most_blocks"] or 0) <= 1:
        return components

    skewed = lookup_join(
        prefix_index, anchors.read().filter(col("blocks") > 1), "anchor", "left_semi"
    )
    skewed = skewed.join(components, "node", "left").withColumn(
        "node", coalesce("root", "node")
    )
    component_weights = skewed.groupBy("anchor", "node").agg(
        F.sum("weight").alias("weight")
    )
    capacity = CROSS_BLOCK_FACTOR * block_shingles
    unresolved_anchors = component_weights.groupBy("anchor").agg(
        F.max(struct("weight", "node"))["node"].alias("largest"),
        ceil(F.sum("weight") / capacity).alias("blocks"),
        ceil((F.sum("weight") - F.max("weight")) / capacity).alias("stored_blocks"),
    )
    unresolved_anchors = store(
        unresolved_anchors.filter(col("stored_blocks") > 0), "divided_anchors"
    )
    if not unresolved_anchors.rows:
        return components
    pending_sets = store(
        lookup_join(
            skewed, unresolved_anchors.read(), "anchor", keys_like=prefix_index
        ),
        "open_sets",
    ).read()
    edges = materialize_edges(
        _build_cross_block_tiles(
            pending_sets.filter(col("node") != col("largest")), pending_sets
        )
    )
    return (
        connected_components(components.union(edges.read()))
        if edges.rows
        else components
    )


def _with_link_counts(prepared: _PreparedSets, block_shingles: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``n_links`` for each input row."""
    documents, distinct_sets, prefix_index, threshold = prepared
    key_cols = ["node", "set_id"]
    n_blocks = ceil(F.sum("weight") / (CROSS_BLOCK_FACTOR * block_shingles))
    anchors = prefix_index.groupBy("anchor").agg(
        n_blocks.alias("stored_blocks"), n_blocks.alias("blocks")
    )
    anchor_shingles = F.filter(
        "shingles", lambda _, i: get("anchors", i) == col("anchor")
    )
    candidates = lookup_join(prefix_index, anchors, "anchor").withColumn(
        "own", anchor_shingles
    )
    tiles = _build_cross_block_tiles(
        candidates, candidates, also=["set_id", "copies", "own"]
    )
    partial_counts = _join_tiles(
        tiles,
        partial(_count_neighbors, threshold),
        "node long, set_id int, partners long",
    )

    neighbor_counts = partial_counts.groupBy(key_cols).agg(
        F.sum("partners").alias("partners")
    )
    n_links = zeroifnull("partners") + col("copies") - 1
    link_counts = distinct_sets.join(neighbor_counts, key_cols, "left").select(
        "digest", n_links.alias("n_links")
    )
    link_counts = store(link_counts, "link_counts").read()
    joined = lookup_join(
        documents.select("doc_id", "n_shingles", "digest"),
        link_counts,
        "digest",
        "left",
    )
    return joined.select("doc_id", "n_shingles", zeroifnull("n_links").alias("n_links"))


def _build_cross_block_tiles(
    stored: DataFrame, probing: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Pair every build-side (``stored``) block with every probe-side (``probing``) block of the same anchor."""

    def explode_block_ids(n_blocks_col: str) -> Column:
        return explode(sequence(lit(0), col(n_blocks_col) - 1))

    build_side = _build_tiles(
        stored,
        _block_id("stored_blocks"),
        explode_block_ids("blocks"),
        *also,
        stored=True,
        probing=False,
    )
    return build_side.union(
        _build_tiles(
            probing,
            explode_block_ids("stored_blocks"),
            _block_id("blocks"),
            *also,
            stored=False,
            probing=True,
        )
    )


def _block_id(n_blocks_col: str, *salt: Column) -> Column:
    return pmod(xxhash64("anchor", "set_id", *salt), col(n_blocks_col))


def _build_tiles(
    sets: DataFrame,
    row: Column,
    column: Column,
    *also: str,
    stored: bool,
    probing: bool,
) -> DataFrame:
    side_flags = [lit(stored).alias("stored"), lit(probing).alias("probing")]
    return sets.select(
        "anchor",
        row.alias("row"),
        column.alias("column"),
        "node",
        "shingles",
        *side_flags,
        *also,
    )


def _join_tiles(
    tiles: DataFrame, join_fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return tiles.groupBy("anchor", "row", "column").applyInArrow(
        lambda tile: join_fn(tile), schema
    )


def _find_tile_matches(
    tile: pa.Table, threshold: Fraction
) -> tuple[SetIndex, Iterator[tuple[int, np.ndarray]]]:
    sets = SetIndex(*flatten_lists(tile["shingles"].combine_chunks()))
    build_indices, probe_indices = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("stored", "probing")
    )
    return sets, find_similar_sets(sets, build_indices, probe_indices, threshold)


def _find_spanning_edges(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Return edges linking each node to the lowest node of its connected component within the tile."""
    nodes, (_, matches) = tile["node"].to_numpy(), _find_tile_matches(tile, threshold)
    roots = nodes.copy()
    for set_idx, neighbors in matches:
        if (roots[neighbors] != roots[set_idx]).any():
            roots_to_merge = np.append(roots[neighbors], roots[set_idx])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"one": nodes, "other": roots}).filter(nodes != roots)


def _count_neighbors(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Count each set's near duplicates within the tile.

    Two sets may share several anchors. To avoid double counting, a pair counts only at the anchor whose ``own``
    shingles include the pair's first common shingle.
    """
    sets, matches = _find_tile_matches(tile, threshold)
    is_anchor_shingle = np.isin(
        sets.values, flatten_lists(tile["own"].combine_chunks())[0]
    )
    nodes, set_ids, copies = (
        tile[name].to_numpy() for name in ("node", "set_id", "copies")
    )
    counts = np.zeros(len(tile), np.int64)
    for set_idx, matched in matches:
        neighbors = matched[
            (nodes[matched] != nodes[set_idx]) | (set_ids[matched] != set_ids[set_idx])
        ]
        counts[set_idx] = copies[
            neighbors[is_anchor_shingle[sets.first_common(neighbors, set_idx)]]
        ].sum()
    return (
        tile.select(["node", "set_id"])
        .append_column("partners", pa.array(counts))
        .filter(counts > 0)
    )
