"""Tests for SentencePiece encoding and decoding against the reference library on unsplit texts."""

import hashlib
from array import array
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from costlake.llm import jobs, pieces
from costlake.llm.pieces import (
    SPACE,
    EncodingMismatch,
    SentencePieceCodec,
    SentencePieceModel,
    merge_by_score,
    build_split_rule,
)
from costlake.llm.vocabularies import WordEncoder, split_words
from tests.llm.corpus import to_multiset, documents, edge_case_rows, sample_rows, table

tricky_text = st.lists(
    st.sampled_from(
        [" ", "    ", "\n", "\r", ";", "the", "in", "a", "'s", "12", SPACE, "<s>"]
    )
    | st.text(max_size=3)
).map("".join)


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=str(piece_model))


@pytest.fixture(scope="module")
def model(piece_model):
    return SentencePieceModel(piece_model.read_bytes(), add_end=False)


def test_merges_highest_priority_pair_first_and_leftmost_on_ties():
    assert merge_by_score("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_by_score("abc", {"ab": 2, "bc": 1, "abc": 3}) == ["abc"]
    assert merge_by_score("aaaaa", {"aa": 1}) == ["aa", "aa", "a"]
    assert merge_by_score("abc", {"abc": 1}) == ["a", "b", "c"]


def test_splits_text_only_where_no_piece_spans_the_boundary():
    words, offsets = split_words(
        [b" abc, ab", b"", "éé".encode()], build_split_rule([" a", "abc"])
    )
    assert [word.decode() for word in words.to_pylist()] == [
        " abc",
        ",",
        " ab",
        "é",
        "é",
    ]
    assert offsets.tolist() == [0, 3, 3, 5]


@settings(max_examples=300, deadline=None)
@given(st.lists(tricky_text, max_size=4))
def test_encoding_matches_reference_library(model, library, texts):
    ids = model.encode(pa.array([text.encode() for text in texts], pa.binary()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]


def test_mismatch_with_reference_library_raises(piece_model, monkeypatch):
    monkeypatch.setattr(pieces, "merge_by_score", lambda word, priorities: list(word))
    with pytest.raises(EncodingMismatch):
        SentencePieceModel(piece_model.read_bytes()).encode(pa.array([b"the"]))


@given(st.lists(st.binary()))
def test_cache_eviction_retains_earliest_and_current_batch_words(texts):
    encode_counts = Counter()

    def encode_words(words):
        encode_counts.update(words)
        return [array("i", list(word)).tobytes() for word in words]

    encoder = WordEncoder(lambda _: True, encode_words, capacity=4)
    for text in (b"a%s.." % text for text in texts):
        assert [ids.tolist() for ids in encoder.encode([text, b""])] == [list(text), []]
        assert encode_counts[b"a"] == 1


def test_encodes_and_decodes_edge_case_rows(spark, piece_model, library):
    codec = SentencePieceCodec(
        spark, piece_model, add_start=True, check_whole_texts=True
    )
    encoded_df = codec.encode_documents(documents(spark, edge_case_rows()))
    rows = encoded_df.withColumn("decoded", codec.decode()).collect()
    expected = Counter(
        (doc_id, (1, *ids, 2), len(ids) + 2, library.decode([1, *ids]))
        for doc_id, text in edge_case_rows()
        for ids in [library.encode(text or "")]
    )
    assert (
        Counter((r.doc_id, tuple(r.ids), r.n_tokens, r.decoded) for r in rows)
        == expected
    )
    null_or_empty_df = table(spark, "ids array<int>", [(None,), ([],), ([None],)])
    assert to_multiset(null_or_empty_df, codec.decode()) == {("",): 3}


def test_job_matches_reference_on_sample_documents(spark, sample_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = Counter(
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, text in sample_rows(sample_dir)
        for ids in [library.encode(text, add_eos=True)]
    )
    assert to_multiset(jobs.encode_pieces(spark, sample_dir), "*") == expected
