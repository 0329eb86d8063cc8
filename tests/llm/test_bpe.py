"""Tests that BPE encoding and decoding exactly match the ``tokenizers`` library."""

import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows, read_stored_rows
from touchline.llm import chunks, queries
from touchline.llm.bpe import Vocabulary, decode_ids, encode_texts
from touchline.llm.chunks import read_tokenizer_json
from touchline.llm.rank_array import MergeTable, merge_words

TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "a",
        "Zé",
        "ß",
        ".",
        ",",
        "'s",
        "7",
        "\u0301",
        "\u00a0",
        "\u3000",
        "Σ",
    ]
)


@pytest.fixture(
    scope="module", params=[queries.WORD_TOKENIZER, queries.PACKING_TOKENIZER]
)
def codec(request):
    tokenizer_json = read_tokenizer_json(request.param)
    vocabulary = Vocabulary(tokenizer_json)
    return vocabulary.encoder(), vocabulary.decode, Tokenizer.from_str(tokenizer_json)


def assert_matches_reference_tokenizer(codec, texts):
    encode, decode, reference = codec
    ids = encode(pa.array(["unused", *texts]).slice(1))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert decode(ids) == [
        reference.decode(token_ids, skip_special_tokens=False)
        for token_ids in ids.to_pylist()
    ]


def test_edge_case_texts_match_reference(codec):
    assert_matches_reference_tokenizer(
        codec,
        [
            *EDGE_CASE_TEXTS[1:],
            "ab" * 48,
            "ab" * 49,
            generate_text(1, 300).replace(" ", ""),
            "-" * 1001,
        ],
    )
    assert_matches_reference_tokenizer(codec, ["", ""])


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=3), max_size=20).map("".join),
        max_size=4,
    )
)
def test_random_texts_match_reference(codec, texts):
    assert_matches_reference_tokenizer(codec, texts)


def test_full_cache_does_not_change_output(codec, monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED_BYTES", 0)
    for _ in range(2):
        assert_matches_reference_tokenizer(
            codec, [generate_text(77), "never seen before"]
        )


def test_decode_skips_unknown_ids(codec):
    _, decode, reference = codec
    ids = [[500, 10**6, 600], [10**6]]
    assert decode(pa.array(ids, pa.large_list(pa.int32()))) == list(
        map(reference.decode, ids)
    )


@pytest.mark.parametrize("length", [5, 301])
def test_merges_lowest_rank_first_and_leftmost_on_ties(length):
    merge_table = MergeTable([(1, 2, 3), (0, 1, 4), (0, 0, 5)])
    tokens, counts = merge_words(
        np.array([0, 1, 2] + [0] * length), np.array([3, length]), merge_table
    )
    assert tokens.tolist() == [0, 3] + [5] * (length // 2) + [0]
    assert counts.tolist() == [2, length // 2 + 1]


def test_rejects_tokenizer_that_merges_across_spaces():
    tokenizer_config = json.loads(read_tokenizer_json(queries.PACKING_TOKENIZER))
    tokenizer_config["pre_tokenizer"]["use_regex"] = False
    with pytest.raises(ValueError, match="across spaces"):
        Vocabulary(json.dumps(tokenizer_config))


def test_round_trip_query_hashes_ids_and_decoded_text(spark, small_dir):
    reference = Tokenizer.from_str(read_tokenizer_json(queries.WORD_TOKENIZER))
    expected = []
    for row in read_stored_rows(small_dir, "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(queries.token_round_trip(spark, small_dir).collect()) == sorted(
        expected
    )


def test_byte_level_round_trip_is_lossless(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_TEXTS, (None, "no id"), (3, "one")]),
        "ids",
        "decoded",
    )
    rows = collect_rows(
        decode_ids(
            encode_texts(docs, queries.PACKING_TOKENIZER), queries.PACKING_TOKENIZER
        )
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    assert all(
        row["decoded"] == (row["text"] or "") and len(row["ids"]) == 4 * row["n_tokens"]
        for row in rows
    )
    assert encode_texts(docs.limit(0), queries.PACKING_TOKENIZER).collect() == []


def test_null_ids_decode_to_empty_string(spark):
    ids_df = spark.createDataFrame([(None,), (b"",)], "ids binary")
    assert [
        row.decoded for row in decode_ids(ids_df, queries.WORD_TOKENIZER).collect()
    ] == ["", ""]
