import numpy as np
import pyarrow as pa
import pytest

from custlake.llm.recurrence import BLOCK_BYTES, map_recurring_windows
from tests.llm.corpus import documents, generate_words


@pytest.mark.parametrize("pool_bytes", [8 * BLOCK_BYTES, BLOCK_BYTES // 8])
def test_detects_only_cross_document_repeats_within_and_across_blocks_and_pools(
    spark, pool_bytes
):
    def count_recurring(block, windows):
        counts = np.bincount(windows.rows[windows.recurs], minlength=len(block))
        return pa.table({"doc_id": block["doc_id"], "recurring": counts})

    cross_block, same_block, same_doc = (
        " ".join(generate_words(seed, length))
        for seed, length in enumerate([10, 7, 20])
    )
    # Each of the first two texts fills a block.
    texts = [
        f"{cross_block} {'a' * BLOCK_BYTES}",
        f"{'b' * BLOCK_BYTES} {cross_block}",
        same_block,
        f"{same_block} c",
        f"{same_doc} {same_doc}",
        "",
        None,
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    counts_df = map_recurring_windows(
        docs_df,
        5,
        count_recurring,
        "doc_id long, recurring long",
        pool_bytes=pool_bytes,
    )
    assert sorted(counts_df.collect()) == list(enumerate([6, 6, 3, 3, 0, 0, 0]))
