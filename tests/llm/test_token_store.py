from collections import Counter
from itertools import accumulate, chain, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from custlake.llm.encoding import Encoder, read_vocabulary
from custlake.llm.queries import TOKENIZER
from custlake.llm.token_store import Layout, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    library_ids,
    generate_words,
    generate_edge_case_texts,
)

ROWS = [
    (3 * index, " ".join(generate_words(index, index % 90))) for index in range(600)
]


@pytest.mark.parametrize("file", [TOKENIZER, "word_bpe_49k.json"])
def test_cached_span_encoding_matches_full_text_encoding(file):
    encoder = Encoder(read_vocabulary(file))
    reference_tokenizer = Tokenizer.from_str(read_vocabulary(file))
    for seed in (1, 2):
        texts = generate_edge_case_texts(1500, seed)
        ids, offsets = encoder.encode(pa.array(texts), end_id=7)
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_and_empty_tables_round_trip_in_doc_id_order(
    spark, many_tasks, tmp_path, rows
):
    store = write_token_store(
        documents(spark, rows, "shard", "ids", "copy"),
        str(tmp_path),
        TOKENIZER,
        end_id=0,
    )
    stored_rows = store.documents().orderBy("start").collect()
    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == Counter(
        (i, *library_ids(text), 0) for i, text in rows
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows),
    ][:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("encoding", "name"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_use_configured_layout(spark, tmp_path, encoding, name):
    layout = Layout(encoding, row_group_bytes=20_000, page_bytes=2000, page_documents=8)
    write_token_store(documents(spark, ROWS), str(tmp_path), TOKENIZER, 0, layout)
    footers = [
        pq.read_metadata(path) for path in (tmp_path / "tokens").glob("*.parquet")
    ]
    assert sum(footer.num_row_groups for footer in footers) > 2 * len(footers)
    columns = {
        column.path_in_schema: column
        for column in map(footers[0].row_group(0).column, range(6))
    }
    assert name in columns["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(
        column.has_column_index and column.has_offset_index
        for column in columns.values()
    )


def test_selective_reads(spark, many_tasks, tmp_path, capsys):
    store = write_token_store(
        documents(spark, ROWS), str(tmp_path), TOKENIZER, 0, Layout(page_documents=4)
    )
    token_stream = [token for _, text in ROWS for token in (*library_ids(text), 0)]
    for start, stop in [
        (0, 1),
        (1000, 1010),
        (5000, 40_000),
        (len(token_stream) - 5, len(token_stream) + 5),
        (70, 70),
    ]:
        parts = store.token_range(start, stop).orderBy("start").collect()
        assert (
            list(chain.from_iterable(part.ids for part in parts))
            == token_stream[start:stop]
        )

    selected_df = store.documents(300, 306)
    assert {row.doc_id: row.ids[:-1] for row in selected_df.collect()} == {
        i: library_ids(text) for i, text in ROWS[100:103]
    }
    selected_df.explain("formatted")
    assert "GreaterThanOrEqual(doc_id,300)" in capsys.readouterr().out
    store.metadata().explain("formatted")
    assert "ids:array" not in capsys.readouterr().out
