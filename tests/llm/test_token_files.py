"""Exact round-trip tests for Simple-8b encoding and token files."""

import io

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from inkweave.llm import queries, recipe, simple8b, token_files
from inkweave.llm.tokenising import LETTERS, build_text_encoder
from tests.comparison import sorted_rows
from tests.llm.brute_force import token_layout, word_token_ids
from tests.llm.conftest import load_column_mapping

BOUNDARY_VALUES = [
    0,
    -1,
    -(2**63),
    *(2**bits - delta for bits in range(1, 63) for delta in (0, 1, 2)),
]
VALUE_RUNS = st.lists(
    st.tuples(
        st.sampled_from(BOUNDARY_VALUES), st.sampled_from([1, 1, 2, 7, 59, 241, 600])
    )
)


@pytest.fixture(scope="module")
def word_encoder(spark):
    return build_text_encoder(
        spark, recipe.get_tokenizer_path(recipe.WORD_TOKENIZER_FILE), 2, by_word=True
    )


def test_corpus_round_trips_through_token_files(spark, data_dirs):
    texts = load_column_mapping(data_dirs["sf0.01"], "documents", "doc_id", "text")
    assert sorted_rows(
        queries.token_file_round_trip(spark, data_dirs["sf0.01"])
    ) == token_layout(texts)


@settings(deadline=None, database=None, max_examples=20)
@given(st.lists(st.text(LETTERS + " .,.,' s\n\u0301İΣ1"), min_size=20))
def test_cached_and_plain_word_ids_match_tokenizer_library(word_encoder, texts):
    assert word_encoder(pa.array(texts)).to_pylist() == word_token_ids(texts)


def test_selectors_pack_as_many_ids_as_fit():
    encoded = simple8b.encode(
        np.array([0] * 240 + [1, 2, 3, 2**15 - 1] + [2**15, 5, 6] + [-100])
    )
    assert encoded.words.view(np.uint64).tolist() == [
        0,
        12 << 60 | 2**15 - 1 << 45 | 3 << 30 | 2 << 15 | 1,
        13 << 60 | 6 << 40 | 5 << 20 | 2**15,
        15 << 60 | simple8b.ESCAPE,
    ]
    assert encoded.escapes.tolist() == [-100] and encoded.blocks.tolist() == [[4, 1]]


@settings(deadline=None, database=None)
@given(VALUE_RUNS, st.integers(0, 3000), st.integers(0, 3000))
def test_reader_supports_arbitrary_ranges(runs, offset_a, offset_b):
    sink = io.BytesIO()
    writer = simple8b.FileWriter(sink)
    for value, count in runs:
        writer.add(np.array([[value, 1, count]]), np.full(count, value))
    writer.finish()
    ids = [value for value, count in runs for _ in range(count)]
    reader = simple8b.FileReader(sink)
    start, stop = sorted(min(n, len(ids)) for n in (offset_a, offset_b))
    assert reader.documents.tolist() == [[value, 1, count] for value, count in runs]
    assert reader.ids(0, len(ids)).tolist() == ids
    assert reader.ids(start, stop).tolist() == ids[start:stop]
    with pytest.raises(ValueError, match="complete"):
        simple8b.FileReader(io.BytesIO(sink.getvalue()[:-8]))


def test_token_offsets_are_contiguous_across_files_and_tasks(
    spark, tmp_path, as_on_a_cluster
):
    encoded_df = spark.range(300).selectExpr(
        "-id AS doc_id", "sequence(-1, id % 9) AS ids"
    )
    output_dir = tmp_path / "odd name 100%"
    assert token_files.write_ids(encoded_df, output_dir, file_tokens=100).count() > 10
    offset_expr = "sum(size(ids)) OVER (ORDER BY doc_id) - size(ids)"
    expected_df = encoded_df.selectExpr("doc_id", offset_expr, "ids")
    assert sorted_rows(token_files.read_ids(spark, output_dir)) == sorted_rows(
        expected_df
    )
    with pytest.raises(FileExistsError):
        token_files.write_ids(encoded_df, output_dir)


def test_task_failure_after_partial_write_does_not_corrupt_output(
    spark, documents, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    encoder = build_text_encoder(
        spark, recipe.get_tokenizer_path(recipe.WORD_TOKENIZER_FILE), 2
    )

    def flaky_encoder(texts):
        if texts[0].as_py() == "c" and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        return encoder(texts)

    manifest_df = token_files.write_texts(
        documents("abc"), flaky_encoder, tmp_path, file_tokens=1
    )
    assert len(list(tmp_path.glob("tokens/*"))) > manifest_df.count() == 3
    rows = sorted_rows(token_files.read_ids(spark, tmp_path))
    assert [row[2] for row in rows] == word_token_ids("abc")


@pytest.mark.parametrize("name", [recipe.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip(spark, odd_documents, odd_rows, tmp_path, name):
    encoder = build_text_encoder(
        spark, recipe.get_tokenizer_path(name), 2, name == recipe.WORD_TOKENIZER_FILE
    )
    token_files.write_texts(odd_documents, encoder, tmp_path)
    doc_ids, texts = zip(odd_rows[-1], *odd_rows[:-1], strict=True)
    rows = sorted_rows(
        token_files.read_ids(spark, tmp_path).select("start", "doc_id", "ids")
    )
    assert [row[1:] for row in rows] == list(
        zip(doc_ids, word_token_ids(texts, name), strict=True)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [None])]])
def test_handles_empty_input_and_null_token_ids(spark, table, tmp_path, rows):
    token_files.write_ids(table("doc_id int, ids array<int>", *rows), tmp_path)
    assert sorted_rows(token_files.read_ids(spark, tmp_path)) == [
        (row[0], 0, []) for row in rows
    ]
