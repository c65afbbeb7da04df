"""Find repeats across passages with a word-level suffix tree built in independent partitions.

Suffixes with a common prefix fall under the same node. The tree can therefore be partitioned by variable-length
prefixes, each just long enough for its suffixes to fit in memory, and the subtrees built in parallel (Mansour et al.,
"ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long Strings"). An internal node at a depth of
``width`` words is a repeat of at least that length. Subtrees are truncated at that depth, since adjacent suffixes under
such nodes can be merged into the maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    pmod,
    sequence,
    size,
    split,
    when,
    xxhash64,
)

from custlake.llm.arrays import numbered
from custlake.llm.tasks import MEGABYTE, group_round_robin, store
from custlake.llm.words import Words
from custlake.operators.skew import lookup_join
from custlake.operators.stacking import union_by_name
from custlake.shipping import ship_library

# Average number of suffix words per group of subtrees.
GROUP_WORDS = MEGABYTE
# Maximum fraction of a group that one subtree may occupy, which keeps groups roughly balanced.
SUBTREE_SHARE = 0.25
# Number of suffixes sampled per full subtree when estimating subtree sizes.
SAMPLES_PER_SUBTREE = 64
# Prefixes are 8-byte hashes, so this bounds the broadcast size. Larger sets use a salted shuffle join.
BROADCAST_PREFIXES = 1_000_000

_LEAVES_SCHEMA = "passage binary, start int, owner long, words string"


def find_repeats(
    passages: DataFrame, width: int, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Find the maximal spans of each passage covered by ``width``-word windows that also occur under a lower owner.

    Each passage has a unique ``passage`` key, a numeric ``owner`` and at least ``width`` ``words``, separated by single
    spaces. Returns ``passage`` with the span's ``start`` and ``stop`` as word offsets. Matching compares the words
    themselves, not their hashes.
    """
    ship_library(passages.sparkSession)
    tokenized = passages.withColumn("words", split("words", " "))
    n_suffixes = tokenized.agg(F.sum(size("words") - width + 1)).first()[0] or 0
    exploded = tokenized.withColumn(
        "start", explode(sequence(lit(0), size("words") - width))
    )
    suffixes = exploded.withColumn("words", F.slice("words", col("start") + 1, width))

    group_size = max(group_words // width, 1)
    partitioned = partition_by_prefix(
        suffixes, width, max(int(group_size * SUBTREE_SHARE), 1)
    )
    n_groups = n_suffixes // group_size + 1
    group = pmod("prefix", lit(n_groups)).cast("int")
    grouped = partitioned.withColumns(
        {"words": array_join("words", " "), "group": group}
    ).drop("prefix")
    leaves = store(
        group_round_robin(grouped, "group", n_groups).applyInArrow(
            _find_duplicate_leaves, _LEAVES_SCHEMA
        ),
        "leaves",
    ).read()

    unresolved = leaves.filter(isnotnull("words"))
    min_owners = unresolved.groupBy("words").agg(F.min("owner").alias("lowest"))
    cross_group_duplicates = lookup_join(unresolved, min_owners, "words").filter(
        col("owner") > col("lowest")
    )
    return _merge_overlapping_windows(
        union_by_name([leaves.filter(isnull("words")), cross_group_duplicates]).select(
            "passage", "start"
        ),
        width,
    )


def partition_by_prefix(suffixes: DataFrame, width: int, capacity: int) -> DataFrame:
    """Add ``prefix``: a hash of the shortest word prefix shared by at most about ``capacity`` suffixes.

    If even the ``width``-word prefix exceeds that, its suffixes fall under a single deep node, so they are hashed by
    position and flagged ``scattered``. Sizes are estimated from a sample, which affects partitioning but not results.
    """

    def hash_prefix(length: Column) -> Column:
        return xxhash64(F.slice("words", 1, length))

    sample_interval = max(capacity // SAMPLES_PER_SUBTREE, 1)
    position_hash = xxhash64("passage", "start")
    sample = suffixes.filter(position_hash % sample_interval == 0).withColumn(
        "length", explode(sequence(lit(1), lit(width)))
    )
    prefix_counts = sample.groupBy(hash_prefix(col("length")).alias("prefix")).count()
    write_result = store(
        prefix_counts.filter(col("count") * sample_interval > capacity), "prefixes"
    )
    hot_prefixes = write_result.read().select("prefix", lit(True).alias("is_crowded"))

    # Every prefix of a hot prefix is also hot, so binary search finds the longest one for each suffix.
    with_depth = suffixes.withColumn("depth", lit(0))
    depth = col("depth")
    for power in reversed(range(width.bit_length() if write_result.rows else 0)):
        probe_depth = least(depth + 2**power, lit(width))
        probed = with_depth.withColumn("prefix", hash_prefix(probe_depth))
        if write_result.rows <= BROADCAST_PREFIXES:
            probed = probed.join(broadcast(hot_prefixes), "prefix", "left")
        else:
            probed = lookup_join(probed, hot_prefixes, "prefix", "left")
        with_depth = probed.withColumn(
            "depth", when(col("is_crowded"), probe_depth).otherwise(depth)
        ).drop("is_crowded")
    is_scattered = depth == width
    output_cols = {
        "prefix": when(is_scattered, position_hash).otherwise(hash_prefix(depth + 1)),
        "scattered": is_scattered,
    }
    return with_depth.withColumns(output_cols).drop("depth")


def _find_duplicate_leaves(group: pa.Table) -> pa.Table:
    """Return the suffixes that share a deep internal node with a leaf of a lower owner.

    For a scattered node that leaf may be in another group, so its lowest-owner leaves in this group are also returned,
    with their ``words``.
    """
    word_ids, _ = Words(group["words"].combine_chunks()).numbered
    leaves, nodes = find_deep_nodes(word_ids.reshape(len(group), -1))
    owners = group["owner"].to_numpy()[leaves]
    min_owners = np.full(len(group), np.iinfo(np.int64).max)
    np.minimum.at(min_owners, nodes, owners)
    is_duplicate = np.zeros(len(group), bool)
    is_duplicate[leaves] = owners > min_owners[nodes]
    words = pc.if_else(is_duplicate, None, group["words"])
    result = group.select(["passage", "start", "owner"]).append_column("words", words)
    return result.filter(is_duplicate | group["scattered"].to_numpy())


def find_deep_nodes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the tree over rows of symbols level by level, pruning each row once its prefix is unique.

    Returns the indices of the rows still under an internal node at the last level, and the ids of those nodes.
    """
    leaves = np.arange(len(suffixes))
    nodes = np.zeros(len(suffixes), np.int64)
    for symbols in suffixes.T:
        nodes, _ = numbered(nodes << 32 | symbols[leaves])
        is_internal = np.bincount(nodes)[nodes] > 1
        leaves = leaves[is_internal]
        nodes = nodes[is_internal]
    return leaves, nodes


def _merge_overlapping_windows(repeated_windows: DataFrame, width: int) -> DataFrame:
    """Merge overlapping or adjacent windows. A passage is within one document, which bounds its partition size."""
    window_spec = Window.partitionBy("passage").orderBy("start")
    starts_new_span = col("start") - lag("start").over(window_spec) > width
    with_span_id = repeated_windows.withColumn(
        "stretch", count_if(starts_new_span).over(window_spec)
    )
    spans = with_span_id.groupBy("passage", "stretch")
    return spans.agg(
        F.min("start").alias("start"), (F.max("start") + width).alias("stop")
    ).drop("stretch")
