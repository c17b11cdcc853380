"""Tests for byte-level BPE encoding and seekable token files."""

import io
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from costlake.llm import jobs
from costlake.llm.byte_bpe import TextTokenizer
from costlake.llm.seekable import CorruptFile, SeekableReader, SeekableWriter
from costlake.llm.token_files import TokenFiles, read_token_file
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_prose,
    sample_rows,
)

WHITESPACE_CHARS = [
    chr(code) for code in range(0x3001) if chr(code).isspace() or code == 0x180E
]
tricky_text = st.lists(
    st.sampled_from(
        [*WHITESPACE_CHARS, *" \n" * 9, "'s", "'", "!", "the", "12", "<|endoftext|>"]
    )
    | st.text(max_size=3)
).map("".join)


@pytest.fixture(scope="module")
def library(byte_tokenizer):
    return Tokenizer.from_file(str(byte_tokenizer))


@pytest.fixture(scope="module")
def tokenizer(byte_tokenizer):
    return TextTokenizer.from_file(byte_tokenizer)


def encode_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1500, deadline=None)
@given(st.lists(tricky_text, max_size=4))
def test_per_word_encoding_matches_whole_text_encoding(tokenizer, library, texts):
    encoded = [
        ids.tolist() for ids in tokenizer.encode([text.encode() for text in texts])
    ]
    assert encoded == [encode_token_ids(library, text) for text in texts]


def test_lookup_table_decoding_matches_reference_for_all_token_ids(tokenizer, library):
    ids = np.random.default_rng(0).permutation(tokenizer.size)
    for length in (1, 7):
        starts = list(range(0, len(ids), length))
        runs = (ids[start : start + length].tolist() for start in starts)
        expected = [library.decode(run, skip_special_tokens=False) for run in runs]
        assert tokenizer.decode_runs(ids, starts) == expected


def test_other_tokenizer_types_fall_back_to_whole_text_encoding(byte_tokenizer):
    word_bpe_path = byte_tokenizer.with_name("word_bpe_49k.json")
    tokenizer = TextTokenizer.from_file(word_bpe_path)
    library = Tokenizer.from_file(str(word_bpe_path))
    (encoded,) = tokenizer.encode([generate_prose(1).encode()])
    expected = encode_token_ids(library, generate_prose(1))
    assert encoded.tolist() == expected
    assert tokenizer.decode_runs(encoded, [0]) == [library.decode(expected)]


def test_corruption_is_detected_and_isolated_to_affected_frame():
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    for content in (b"first", b"second", b"third"):
        writer.add_frame(content)
    writer.add_note(b"aside")
    writer.finish()
    # Simulate corruption by changing one byte in the second frame.
    reader = SeekableReader(io.BytesIO(stream.getvalue().replace(b"second", b"sec0nd")))
    assert (reader.frames(0, 1), reader.frames(2, 3)) == ([b"first"], [b"third"])
    assert reader.note(3) == b"aside"
    with pytest.raises(CorruptFile, match="frame 1"):
        reader.frames(0, 3)
    for truncated in (stream.getvalue()[:-1], stream.getvalue()[1:], b""):
        with pytest.raises(CorruptFile):
            SeekableReader(io.BytesIO(truncated))


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, byte_tokenizer, library):
    output_dir = tmp_path / "odd name 100%"
    files = TokenFiles(spark, str(output_dir))
    files.write(
        documents(spark, edge_case_rows()),
        byte_tokenizer,
        end_id=70_000,
        max_file_bytes=500,
    )
    rows = sorted(files.read().collect(), key=lambda row: row.start)
    expected = Counter(
        (doc_id, *encode_token_ids(library, text), 70_000)
        for doc_id, text in edge_case_rows()
    )
    assert Counter((row.doc_id, *row.ids) for row in rows) == expected
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in edge_case_rows()]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]

    compressed = b"".join(
        path.read_bytes() for path in sorted(output_dir.glob("*.zst"))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .readall()
    )
    assert np.frombuffer(decompressed, "<u4").tolist() == [
        token for row in rows for token in row.ids
    ]
    assert to_multiset(files.read([0, 21, 999]), "doc_id", "start") == Counter(
        (row.doc_id, row.start) for row in rows if row.doc_id in (0, 21)
    )
    with pytest.raises(FileExistsError):
        files.write(documents(spark, []), byte_tokenizer)


def test_reads_only_requested_documents(spark, tmp_path, byte_tokenizer):
    class ByteCountingStream(io.BytesIO):
        fetched = 0

        def read(self, size):
            self.fetched += size
            return super().read(size)

    docs = documents(
        spark, [(doc_id, generate_prose(doc_id, 1000)) for doc_id in range(90)]
    )
    TokenFiles(spark, str(tmp_path)).write(docs, byte_tokenizer)
    stream = ByteCountingStream(min(tmp_path.glob("*.zst")).read_bytes())
    assert [batch["doc_id"].to_pylist() for batch in read_token_file(stream, [3])] == [
        [3]
    ]
    assert stream.fetched < len(stream.getvalue()) / 10


def test_empty_input_produces_no_token_files(spark, tmp_path, byte_tokenizer):
    files = TokenFiles(spark, str(tmp_path)).write(documents(spark, []), byte_tokenizer)
    assert files.read().count() == files.manifest().count() == 0


def test_job_matches_reference_on_sample_documents(spark, sample_dir, library):
    expected, offset = Counter(), 0
    for doc_id, text in sorted(sample_rows(sample_dir)):
        ids = np.array([*encode_token_ids(library, text), 0], "<u4")
        expected[doc_id, offset, len(ids), zlib.crc32(ids.tobytes())] += 1
        offset += len(ids)
    assert to_multiset(jobs.export_token_ids(spark, sample_dir), "*") == expected
