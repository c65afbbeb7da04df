"""Tests for the named queries against the sample corpus."""

import struct
import zlib
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from custlake.definitions import build_sql
from custlake.llm import queries
from custlake.llm.encoding import read_vocabulary
from tests.helpers import assert_matches_sql, bag
from tests.llm.corpus import library_ids
from tests.llm.test_merge_replay import build_tiktoken_encoder


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


def read_column_by_doc_id(data_dir, table_name, column):
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.near_duplicate_groups,
        queries.repeated_passages,
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), build_sql(query.__name__), data_dir)


def test_token_counts(spark, data_dir):
    assert set(bag(queries.token_counts(spark, data_dir))) == {
        (
            doc_id,
            len(text.encode()),
            len(library_ids(text)),
            len(library_ids(text)) > 512,
        )
        for doc_id, text in read_column_by_doc_id(data_dir, "documents", "text").items()
    }


def test_token_files(spark, data_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_column_by_doc_id(data_dir, "documents", "text").items()
    ):
        ids = [*library_ids(text), 0]
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted(queries.token_files(spark, data_dir).collect()) == expected


def test_byte_pair_round_trip(spark, data_dir):
    encode = build_tiktoken_encoder(read_vocabulary(queries.MULTILINGUAL_RANKS))
    expected = []
    for doc_id, text in sorted(
        read_column_by_doc_id(data_dir, "documents", "text").items()
    ):
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, encode(text))), text)
        ]
        expected.append((doc_id, len(encode(text)), *digests))
    assert sorted(queries.byte_pair_round_trip(spark, data_dir).collect()) == expected


def test_packed_pieces(spark, data_dir):
    ids = {
        doc_id: [*library_ids(text), 1]
        for doc_id, text in read_column_by_doc_id(data_dir, "documents", "text").items()
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert all(
        piece.ids_crc32 == checksum(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    assert sum(map(len, ids.values())) > 0.995 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_held_out_language_accuracy(spark, data_dir):
    labels = read_column_by_doc_id(data_dir, "documents", "lang")
    held_out = queries.document_languages(spark, data_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.97 * len(
        held_out
    )


def test_held_out_toxicity_recall_and_precision(spark, sample_data):
    labels = read_column_by_doc_id(sample_data / "sf0.1", "labels", "toxic")
    held_out = (
        queries.toxicity_scores(spark, str(sample_data / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    assert all(zlib.crc32(b"%d" % row.doc_id) % 5 == 0 for row in held_out)
    toxic_ids = {row.doc_id for row in held_out if labels.get(row.doc_id)}
    flagged_ids = {
        row.doc_id for row in held_out if row.predicted and row.doc_id in labels
    }
    assert len(toxic_ids & flagged_ids) > 0.85 * len(toxic_ids)
    assert len(toxic_ids & flagged_ids) > 0.9 * len(flagged_ids)
