"""An edit-distance similarity self-join that avoids comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    when,
    xxhash64,
)

from custlake.operators.ranking import top_n_per_key
from custlake.operators.sizing import repartition_if_small
from custlake.operators.skew import lookup_join
from custlake.operators.stacking import union_by_name
from custlake.sinks.files import write_files
from custlake.workspace import materialize, allocate_scratch_folder

MAX_BUCKET_SIZE = 32


def find_similar_text_pairs(
    df: DataFrame,
    block_col: str,
    text_col: str,
    max_edits: int = 2,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs ``text_a < text_b`` with the same ``block_col`` that are at most ``max_edits`` apart.

    The ``edits`` column holds their Levenshtein distance in code points.

    If a text is split into ``max_edits + 1`` segments, at least one is unchanged, so candidates are joined on segments
    (Li et al., "Pass-Join"). A segment shared by more than ``max_bucket_size`` texts, such as a common first name,
    would pair them all. Such buckets are split repeatedly on the remainder of each text, which must be within the same
    distance, until they are small enough. No pair is missed: ``max_bucket_size`` affects the cost, never the result.
    """
    texts = repartition_if_small(
        materialize(
            df.select(block_col, text_col).toDF("block", "text").dropna().distinct(),
            "texts",
        )
    )
    # Each text probes for matches of the same length or up to max_edits shorter.
    probes = texts.withColumn(
        "excess", explode(sequence(lit(0), least(F.length("text"), lit(max_edits))))
    )
    probes = probes.withColumns(
        {
            "signature": xxhash64("block", F.length("text") - col("excess")),
            "rest": col("text"),
            "is_own": col("excess") == 0,
        }
    )

    match_dfs = []
    while True:
        checkpoint = write_files(
            _match_by_signature(
                _extend_signatures(probes, max_edits), max_edits, max_bucket_size
            ),
            allocate_scratch_folder(df.sparkSession, "similar-texts"),
            metrics={"crowded": count_if("crowded")},
        )
        match_dfs.append(checkpoint.read().filter(~col("crowded")))
        if not checkpoint.metrics["crowded"]:
            break
        probes = checkpoint.read().filter("crowded").select(probes.columns)

    pairs = union_by_name(match_dfs).select(
        "block", least("text", "other"), greatest("text", "other"), "edits"
    )
    return pairs.toDF(block_col, "text_a", "text_b", "edits").distinct()


def _extend_signatures(probes: DataFrame, max_edits: int) -> DataFrame:
    """Move one segment from ``rest`` into ``signature``, emitting a row for each segment and offset that could match.

    ``is_own`` stays true while a row follows the text's own segmentation. Those rows form the index that is probed.
    """
    segment_index = col("number")
    shift = col("shift")
    length_diff = col("excess")
    # Some segment is unchanged with at most segment_index edits before it and the remaining edits after it.
    edits_after = max_edits - segment_index
    shifts = sequence(
        greatest(-segment_index, length_diff - edits_after),
        least(segment_index, length_diff + edits_after),
    )
    start, end = (
        floor((F.length("rest") - length_diff) * boundary / (max_edits + 1))
        for boundary in (segment_index, segment_index + 1)
    )
    position = (start + shift + 1).cast("int")
    length = (end - start).cast("int")
    return (
        probes.withColumn("number", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("shift", explode(shifts))
        .select(
            "block",
            "text",
            "excess",
            xxhash64(
                "signature", segment_index, substring("rest", position, length)
            ).alias("signature"),
            overlay("rest", lit(""), position, length).alias("rest"),
            (col("is_own") & (shift == 0)).alias("is_own"),
        )
    )


def _match_by_signature(
    probes: DataFrame, max_edits: int, max_bucket_size: int
) -> DataFrame:
    """Join probes to similar ``other`` texts on signature. An oversized bucket yields one ``crowded`` row per probe."""
    index_entries = probes.filter("is_own").select(
        "signature",
        col("block").alias("other_block"),
        col("text").alias("other"),
        # Texts that share all but max_edits characters all match each other, so their bucket needs no splitting.
        (F.length("rest") > max_edits).alias("can_disperse"),
    )
    is_oversized = count("*").over(Window.partitionBy("signature")) > max_bucket_size
    splittable_entries = (
        top_n_per_key(
            index_entries.filter("can_disperse"),
            ["signature"],
            ["other"],
            max_bucket_size + 1,
            "place",
        )
        .withColumn("crowded", is_oversized)
        .filter(~col("crowded") | (col("place") == 1))
    )
    index = union_by_name(
        [
            splittable_entries,
            index_entries.filter(~col("can_disperse")).withColumn(
                "crowded", lit(False)
            ),
        ]
    )
    # Signatures are hashes and can collide, so recheck the blocking key. The distance is -1 above the threshold.
    edit_distance = when(
        col("block") == col("other_block"), levenshtein("text", "other", max_edits)
    )
    candidates = lookup_join(probes, index, "signature").select(
        *probes.columns, "other", "crowded", edit_distance.alias("edits")
    )
    return candidates.filter(
        col("crowded") | ((col("text") != col("other")) & (col("edits") > 0))
    )
