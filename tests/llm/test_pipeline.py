"""Tests for the corpus pipeline and CLI commands. The edge-case documents are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from inkweave import cli
from inkweave.llm import jobs, recipe
from inkweave.llm.corpus import read_table
from inkweave.plans.staging import stage
from inkweave.sources.store import TableStore
from tests.comparison import sorted_rows
from tests.llm.brute_force import duplicate_groups, rank_encoder, split_words
from tests.llm.conftest import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    load_column_mapping,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    stage_dfs = [with_conflicting_columns(read_table(spark, data_dir, "documents"))]
    for _, apply_stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage(apply_stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert sorted_rows(stage_dfs[-2].select(*CONFLICTING_COLUMNS).distinct()) == [
        ("mine",) * len(CONFLICTING_COLUMNS)
    ]
    raw, non_toxic, high_quality, deduplicated, mixed = (
        dict(sorted_rows(df["doc_id", "text"])) for df in stage_dfs[:-1]
    )

    toxic, quality = (
        load_column_mapping(data_dir, "labels", "doc_id", c)
        for c in ("toxic", "quality")
    )
    clean_ids = {i for i in toxic if quality[i] and not toxic[i]}
    assert len(clean_ids - set(high_quality)) <= 0.01 * len(clean_ids)
    assert sum(toxic.get(i, 0) for i in non_toxic) <= 0.25 * sum(toxic.values())
    assert sum(quality.get(i) == 0 for i in high_quality) <= 0.05 * list(
        quality.values()
    ).count(0)
    assert sorted(deduplicated) == [
        row[0] for row in duplicate_groups(high_quality) if row[3]
    ]

    languages = load_column_mapping(data_dir, "documents", "doc_id", "lang")
    token_counts = {i: len(split_words(text)) for i, text in mixed.items()}
    english_share = sum(
        n for i, n in token_counts.items() if languages[i] == "en"
    ) / sum(token_counts.values())
    assert set(mixed) < set(deduplicated) and english_share == pytest.approx(
        0.5, abs=0.08
    )
    token_ids = {i: rank_encoder().encode_ordinary(raw[i]) for i in sorted(mixed)}
    assert sorted_rows(stage_dfs[-1]) == [
        (i, len(token_ids[i]), token_ids[i], True) for i in token_ids
    ]


@pytest.mark.parametrize(
    ("condition", "kept"), [("true", [3, 4, 5, 6, 7]), ("false", [])]
)
def test_pipeline_handles_edge_case_and_empty_tables(
    spark, odd_documents, table, tmp_path, condition, kept
):
    odd_documents.filter(condition).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = table("doc_id bigint, toxic int", (6, 0), (7, None))
    labels_df.filter(condition).write.parquet(str(tmp_path / "labels.parquet"))
    tokens = sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids")
    )
    assert tokens == [
        (i, rank_encoder().encode_ordinary(EDGE_CASE_TEXTS[i])) for i in kept
    ]


def test_encode_export_decode_commands_round_trip(spark, data_dirs, tmp_path):
    documents_path = Path(data_dirs["sf0.001"]) / "documents.parquet"
    ranks_path = recipe.get_tokenizer_path(recipe.BYTE_BPE_RANKS_FILE)
    commands = cli.collect_public_functions(jobs)
    ids_path, export_path, texts_path = (
        tmp_path / name for name in ("ids", "plain", "texts")
    )
    cli.main(
        [
            "encode",
            f"--documents={documents_path}",
            f"--ranks={ranks_path}",
            f"--output={ids_path}",
        ],
        commands,
    )
    store = TableStore(spark, tmp_path / "store").commit(
        {"ids": spark.read.parquet(str(ids_path))}
    )
    cli.main(
        ["export", f"--folder={store.folder}", "--table=ids", f"--output={export_path}"]
    )
    cli.main(
        [
            "decode",
            f"--ids={export_path}",
            f"--ranks={ranks_path}",
            f"--output={texts_path}",
        ],
        commands,
    )
    original = load_column_mapping(documents_path.parent, "documents", "doc_id", "text")
    assert dict(sorted_rows(spark.read.parquet(str(texts_path)))) == original


def test_commands_chain_and_do_not_overwrite_existing_output(
    spark, documents, tmp_path
):
    texts_path, ids_path, decoded_path = (
        str(tmp_path / name) for name in ("texts", "ids", "back")
    )
    ranks_path = recipe.get_tokenizer_path(recipe.BYTE_BPE_RANKS_FILE)
    documents(["one", "two"]).write.parquet(texts_path)
    jobs.encode(spark, texts_path, ranks_path, ids_path)
    jobs.decode(spark, ids_path, ranks_path, decoded_path)
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.encode(spark, texts_path, ranks_path, decoded_path)
    assert sorted_rows(spark.read.parquet(decoded_path)) == [(0, "one"), (1, "two")]


def test_commands_parse_rule_and_weight_arguments(spark, documents, table, tmp_path):
    def write_parquet(name, df):
        df.write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    url_rows = (1, "x://a.org/b/c", None), (2, "x://a.org/c", None)
    pages_path = write_parquet(
        "pages", table("page_id int, url string, bad boolean", *url_rows)
    )
    verdicts = jobs.judge_urls(
        spark, pages_path, pages_path, tmp_path / "a", "a.org/b/", "b.com, org"
    )
    assert sorted_rows(verdicts.select("rule", "verdict")) == [
        ("a.org/b/", "allow"),
        ("org/", "block"),
    ]
    documents_path = write_parquet(
        "rows",
        documents(["sea " * 99, "hill " * 99]).selectExpr("*", "doc_id AS domain"),
    )
    mixture = jobs.mix(
        spark, documents_path, documents_path, "0=0, 1=1", tmp_path / "b"
    )
    assert sorted_rows(mixture.select("doc_id")) == [(1,), (1,)]
