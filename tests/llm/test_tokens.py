"""Test the cached encoder, sequence packing and token store against full-text tokenization."""

import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, normalizers

from brackish.llm import corpus, queries
from brackish.llm.packing import (
    assemble_sequences,
    hilbert_index,
    pack_by_hilbert_order,
)
from brackish.llm.token_store import (
    StorageLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from brackish.llm.tokens import Encoder, get_tokenizer_path
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    documents,
    sort_rows,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *"  \n\t\x1c\x85\xa0 　aAΣé́'1.,_|<—中😀",
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(tokenizer(name).to_str(), 1)


def ids_of(text, name, end_id):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text()
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        ids_of(t, name, 1) for t in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("brackish.llm.tokens._CACHE_SLOTS", 32)
    monkeypatch.setattr("brackish.llm.tokens._CACHED_IDS", 1000)
    rng = random.Random(0)
    small_cache_encoder = Encoder(tokenizer(BYTE_LEVEL).to_str(), 1)
    for text in (generate_text(rng, 100) for _ in range(20)):
        ids, _ = small_cache_encoder.encode(pa.array([text]))
        assert ids.tolist() == ids_of(text, BYTE_LEVEL, 1)


def test_prepend_normalizer_falls_back_to_full_text_encoding():
    prefix_tokenizer = Tokenizer.from_str(tokenizer(BYTE_LEVEL).to_str())
    prefix_tokenizer.normalizer = normalizers.Prepend("#")
    ids, _ = Encoder(prefix_tokenizer.to_str(), 1).encode(pa.array(["of the sea"]))
    assert ids.tolist() == [*prefix_tokenizer.encode("of the sea").ids, 1]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_packing_includes_each_document_once_and_pads_only_last_sequence(
    spark, many_partitions
):
    rng = random.Random(4)
    rows = [
        (i, generate_text(rng, 10 * (i % 9))) for i in range(40)
    ] + build_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    segments_df = pack_by_hilbert_order(
        docs_df, get_tokenizer_path(BYTE_LEVEL), end_id=70_000, sequence_length=500
    )

    rebuilt_docs, token_count = [], 0
    for segment in segments_df.orderBy("sequence_id", "offset").collect():
        assert (segment.sequence_id, segment.offset) == divmod(token_count, 500)
        if segment.start == 0:
            rebuilt_docs.append((segment.doc_id, []))
        assert (segment.doc_id, segment.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][1]),
        )
        rebuilt_docs[-1][1].extend(np.frombuffer(segment.ids, "<u4").tolist())
        token_count += segment.length
    assert sort_rows(rebuilt_docs) == sort_rows(
        [(r[0], ids_of(r[1], BYTE_LEVEL, 70_000)) for r in rows]
    )

    sequences = (
        assemble_sequences(segments_df, 500, pad_id=9).orderBy("sequence_id").collect()
    )
    token_stream = np.frombuffer(
        b"".join(sequence.ids for sequence in sequences), "<u4"
    ).tolist()
    assert token_stream == [i for _, ids in rebuilt_docs for i in ids] + [9] * (
        -token_count % 500
    )


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    segments_df = pack_by_hilbert_order(
        documents(spark, [(1, "a b c")]), get_tokenizer_path(BYTE_LEVEL), 1
    )
    assert len(assemble_sequences(segments_df).first().ids) == 4 * 4


def test_packing_groups_documents_by_topic(spark):
    rng = random.Random(5)
    topics = [
        "fish sea salt wave",
        "code bug test file",
        "rain sun wind snow",
        "red blue pink tan",
    ]
    rows = [
        (i, " ".join(rng.choices(topics[i % 4].split(), k=200))) for i in range(120)
    ]
    segments_df = pack_by_hilbert_order(
        documents(spark, rows), get_tokenizer_path(BYTE_LEVEL), end_id=1
    )
    topic_order = [
        segment.doc_id % 4
        for segment in segments_df.orderBy("sequence_id", "offset").collect()
    ]
    assert sum(a != b for a, b in pairwise(topic_order)) < 15


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_store_round_trip_and_range_reads(spark, tmp_path, encoding, stored_as):
    rng = random.Random(6)
    rows = [
        (900 - i, generate_text(rng, 100)) for i in range(600)
    ] + build_edge_case_rows()
    layout = StorageLayout(
        encoding, shard_text_bytes=300_000, row_group_bytes=30_000, page_rows=16
    )
    store_path = str(tmp_path / "store")
    tokenizer_path = get_tokenizer_path(WORD_LEVEL)
    write_tokens(
        with_conflicting_columns(documents(spark, rows)),
        store_path,
        tokenizer_path,
        2,
        layout,
    )

    stored_rows = read_tokens(spark, store_path).orderBy("start").collect()
    expected = sort_rows([(row[0], ids_of(row[1], WORD_LEVEL, 2)) for row in rows])
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in expected]
    assert sort_rows([(row.doc_id, row.ids) for row in stored_rows]) == expected
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([len(r.ids) for r in stored_rows])[:-1],
    ]

    token_stream = [i for row in stored_rows for i in row.ids]
    for start, end in [
        (0, 1),
        (777, 90_000),
        (len(token_stream) - 3, len(token_stream) + 5),
        (50, 50),
    ]:
        range_rows = (
            read_token_range(spark, store_path, start, end).orderBy("start").collect()
        )
        assert [i for row in range_rows for i in row.ids] == token_stream[start:end]

    file_metadata = [
        pq.read_metadata(file)
        for file in sorted(Path(store_path, "tokens").glob("*.parquet"))
    ]
    assert len(file_metadata) > 1 and file_metadata[0].num_row_groups > 1
    columns = {
        c.path_in_schema: c for c in map(file_metadata[0].row_group(0).column, range(4))
    }
    assert stored_as in columns["ids.list.element"].encodings
    assert (
        columns["doc_id"].has_column_index
        and columns["ids.list.element"].has_offset_index
    )
    metadata_df = (
        read_tokens(spark, store_path).where("doc_id = 400").select("start", "n_tokens")
    )
    plan = metadata_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,400)" in plan and "ids#" not in plan
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, rows), store_path, tokenizer_path, 2)


def test_empty_input_produces_no_segments_and_empty_store(spark, tmp_path):
    empty_df = documents(spark, [])
    tokenizer_path = get_tokenizer_path(BYTE_LEVEL)
    assert pack_by_hilbert_order(empty_df, tokenizer_path, 1).collect() == []
    write_tokens(empty_df, str(tmp_path / "store"), tokenizer_path, 2)
    assert read_tokens(spark, str(tmp_path / "store")).collect() == []


def test_queries_return_token_id_checksums(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = to_sorted_tuples(
        corpus.table(spark, data_dir, "documents"), "doc_id", "text"
    )

    expected, start = [], 0
    for doc_id, text in texts:
        ids = ids_of(text, WORD_LEVEL, 2)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert to_sorted_tuples(queries.parquet_token_store(spark, data_dir)) == expected

    ids, packed_counts = {
        doc_id: ids_of(text, BYTE_LEVEL, 1) for doc_id, text in texts
    }, defaultdict(int)
    for segment in queries.curve_packing(spark, data_dir).collect():
        assert segment.ids_crc32 == checksum(
            ids[segment.doc_id][segment.start :][: segment.length]
        )
        assert segment.offset + segment.length <= 2048 and segment.doc_tokens == len(
            ids[segment.doc_id]
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
