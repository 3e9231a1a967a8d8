"""Tests comparing byte-level BPE with tiktoken, and its UTF-8 decoder with Python's."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inkweave.llm import queries, recipe
from inkweave.llm.batches import TokenIdCache, to_token_id_array
from inkweave.llm.bpe import BytePairEncoding, BpeCodec
from inkweave.llm.bpe_machines import BpeTransducer, IncrementalUtf8Decoder
from tests.comparison import sorted_rows
from tests.llm.brute_force import rank_encoder, token_digests
from tests.llm.conftest import load_column_mapping

EDGE_CASE_TEXT = st.text(" \n\t\xa0\u3000 \x1c\x85'stréß0９.!語\U0001f600", max_size=30)
MALFORMED_UTF8 = st.lists(
    st.sampled_from(bytes.fromhex("61 80 8f 90 9f a0 bf c0 c2 e0 e1 ed f0 f4 f5"))
)


@pytest.fixture(scope="module")
def encoding():
    return BytePairEncoding.load(recipe.get_tokenizer_path(recipe.BYTE_BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def codec(encoding):
    return BpeCodec(encoding.ranks)


def test_corpus_encoding_matches_tiktoken(spark, data_dirs):
    texts = load_column_mapping(data_dirs["sf0.01"], "documents", "doc_id", "text")
    digests = sorted_rows(queries.byte_pair_round_trip(spark, data_dirs["sf0.01"]))
    assert digests == sorted(
        (doc_id, *token_digests(text)) for doc_id, text in texts.items()
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.text(st.characters(max_codepoint=0x52F)) | EDGE_CASE_TEXT,
        min_size=1,
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, texts):
    ids = codec.encode(pa.array(["skipped ", *texts])[1:])
    assert ids.to_pylist() == list(map(rank_encoder().encode_ordinary, texts))
    assert codec.decode(ids).to_pylist() == texts


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(94, 260) | st.integers(0, 50_255)), min_size=1))
def test_batch_and_streaming_decode_match_tiktoken(codec, id_lists):
    expected = list(map(rank_encoder().decode, id_lists))
    assert (
        codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == expected
    )
    assert ["".join(codec.stream(ids)) for ids in id_lists] == expected


@settings(deadline=None, database=None, max_examples=300)
@given(MALFORMED_UTF8)
def test_malformed_utf8_replacement_matches_python(byte_values):
    decoder = IncrementalUtf8Decoder()
    text = (
        "".join(decoder.feed(bytes([byte])) for byte in byte_values) + decoder.finish()
    )
    assert text == bytes(byte_values).decode(errors="replace")


def test_code_point_classification_matches_tiktoken(codec):
    # A contraction is a separate pre-token after a letter or digit, but not after other characters.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    text = "".join(f" {chr(code_point)}'s" for code_point in code_points)
    assert codec.encode(pa.array([text]))[0].as_py() == rank_encoder().encode_ordinary(
        text
    )


def test_streaming_decode_buffers_only_incomplete_characters(codec):
    assert list(codec.stream(rank_encoder().encode_ordinary("a\U0001f600"))) == [
        "a",
        "",
        "😀",
        "",
    ]


def test_lookahead_is_bounded_and_state_eviction_preserves_output(encoding):
    default = BpeTransducer(encoding.ranks)
    limited = BpeTransducer(encoding.ranks, max_arcs=7)
    for piece in ("a" * 3001, "thinanerthe" * 300, "=" * 1000, "0123456789" * 200):
        expected = rank_encoder().encode_ordinary(piece)
        assert (
            default.encode(piece.encode()) == limited.encode(piece.encode()) == expected
        )
    assert default.lookahead() <= 2 * max(map(len, encoding.ranks))


def test_cache_encodes_each_string_once_until_full():
    cache_misses = []

    def encode_as_lengths(strings):
        cache_misses.extend(strings.to_pylist())
        return to_token_id_array([len(string)] for string in strings.to_pylist())

    cache = TokenIdCache(encode_as_lengths, max_bytes=60)
    for strings in (["a", "bb"], ["bb", "ccc", "a"], ["d" * 50], ["a"]):
        assert cache(pa.array(strings)).to_pylist() == [
            [len(string)] for string in strings
        ]
    assert cache_misses == ["a", "bb", "ccc", "d" * 50, "a"]


def test_handles_edge_case_rows(encoding, odd_documents, odd_rows, table):
    encoded = encoding.encode(odd_documents)
    assert sorted_rows(encoded) == [
        (i, rank_encoder().encode_ordinary(t or "")) for i, t in odd_rows
    ]
    assert sorted_rows(encoding.decode(encoded)) == [
        (i, text or "") for i, text in odd_rows
    ]
    invalid = table(
        "doc_id int, ids array<bigint>", (1, None), (2, [64, None, -1, 2**40, 60_000])
    )
    assert sorted_rows(encoding.decode(invalid)) == [(1, ""), (2, "a" + "\ufffd" * 4)]


def test_handles_empty_table_and_rejects_incomplete_vocabulary(encoding, documents):
    assert sorted_rows(encoding.round_trip(documents([]))) == []
    with pytest.raises(ValueError, match="every byte"):
        BytePairEncoding({b"a": 0})
