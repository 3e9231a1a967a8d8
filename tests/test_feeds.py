"""Tests for text file ingestion. Uses synthetic files, several of them deliberately malformed."""

import csv
import gzip
import io
import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from inkweave.jobs import ingest, streams
from inkweave.plans import ranking
from inkweave.plans.staging import stage
from inkweave.queries import feeds_sql
from inkweave.sources import feeds, sinks, text_files
from inkweave.sources.store import TableStore
from inkweave.sources.text_files import NUMBER_IN_FILE_NAME, read_lines
from inkweave.streaming.feeds import read_files, read_queries, read_titles
from tests.awkward import write_table
from tests.brute_force import parse_feed_files
from tests.comparison import assert_matches_sql, sorted_rows

ADJACENCY_SCHEMA = "user_id string, friend_ids array<string>"
LOADERS = {
    "book": (ingest.load_books, "lines"),
    "summaries": (ingest.load_summaries, "summaries"),
    "titles": (ingest.load_titles, "titles"),
    "queries": (ingest.load_queries, "queries"),
    "friends": (ingest.load_friend_lists, "adjacency"),
    "messages": (ingest.load_messages, "messages"),
}
MALFORMED_BODIES = [
    None,
    "",
    "\ufeff",
    "\n",
    "x\n\n",
    "x\n\n",
    '\ufeffh\r\n1\ta,,b\tc\r\r"x""",\n"open,1',
]
MALFORMED_BODIES += ["".join(Random(1).choices('aé"""\\,,, \t\t\n\n\r', k=20_000))]
EDGE_CASE_FIELDS = [None, "", " ", "a", 'a"b', '"', "a,b", "a\\", "#"]
EDGE_CASE_FIELDS += ["\t", "a\n", "\r", "\ufeffa", "é\u2028"]


@pytest.fixture
def feed(tmp_path):
    def write(files):
        folder = tmp_path / "feed"
        folder.mkdir()
        for file_id, body in files.items():
            (folder / f"{file_id}.txt").write_bytes(body.encode())
        return str(folder)

    return write


@pytest.fixture
def load(spark, feed, tmp_path):
    """Provide an ingest job runner that returns accepted rows and rejected `(file_id, line_no)` pairs."""

    def run(job, files):
        output = str(tmp_path / "out")
        accepted = sorted_rows(job(spark, feed(files), output, numbered=True))
        rejected = TableStore(spark, output).read(
            "rejected_lines", "file_id int, line_no int"
        )
        return accepted, sorted_rows(rejected.select("file_id", "line_no"))

    return run


def test_handles_line_endings_and_byte_order_marks(load):
    bodies = ["\ufeffa\r\n\r\n b\rc\n", "", "\ufeff", "\ufeff\ufeff\n", "x\u2028y\n\n"]
    lines, _ = load(ingest.load_books, dict(enumerate(bodies, start=1)))
    assert lines == [
        (1, 0, "a"),
        (1, 1, ""),
        (1, 2, " b"),
        (1, 3, "c"),
        (4, 0, "\ufeff"),
        (5, 0, "x\u2028y"),
        (5, 1, ""),
    ]


def test_lines_are_numbered_across_file_splits(spark, feed, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "301",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    line_endings = ["\n", "\r\n", "\r", "\r\n\r\n"]
    body = "\ufeff" + "".join(
        f"é{n}" * (200 if n == 9 else 1) + line_endings[n % 4] for n in range(900)
    )
    expected = re.split("\r\n|\r|\n", body[1:])[:-1]
    folder = feed({10: body, 9: "first"})
    lines = sorted_rows(read_lines(spark, folder, NUMBER_IN_FILE_NAME, positions=True))
    assert lines == [
        (9, 0, 0, "first"),
        *((10, n, n + 1, line) for n, line in enumerate(expected)),
    ]


def test_numbering_many_files_does_not_move_them_to_one_partition(
    load, monkeypatch, as_on_a_cluster
):
    windows = []

    def stage_spy(df):
        plan = df._jdf.queryExecution().analyzed().toString()
        windows.extend(re.findall(r"windowspecdefinition\((\w+)#\w+( ASC)?", plan))
        return stage(df)

    for module in (text_files, ranking):
        monkeypatch.setattr(module, "stage", stage_spy)
    queries, _ = load(ingest.load_queries, {n: "q\n" * (n % 3) for n in range(2000)})
    line_keys = [(n, line_no) for n in range(2000) for line_no in range(n % 3)]
    assert queries == [
        (query_id, *line_key, "q") for query_id, line_key in enumerate(line_keys)
    ]
    assert {column for column, is_unpartitioned in windows if is_unpartitioned} == {
        "_task"
    }


def test_empty_folder_returns_empty_table(load):
    assert load(ingest.load_summaries, {}) == ([], [])


def test_load_summaries(load):
    accepted, rejected = load(
        ingest.load_summaries, {1: '1\t"Hi" he said\textra\n7\n\n\t\n'}
    )
    assert accepted == [(1, 0, "1", '"Hi" he said'), (1, 3, "", "")]
    assert rejected == [(1, 1), (1, 2)]


def test_title_deduplication_keeps_first_file_and_line(load):
    files = {
        10: "1\tx\tLater\n",
        9: "1\tx\n1\tx\tTin Friend\t1999\n 1\t\t\n1\tx\tAgain",
    }
    assert load(ingest.load_titles, files) == (
        [(" 1", "", 1), ("1", "Tin Friend", 3)],
        [(9, 0)],
    )


def test_queries_are_numbered_across_files(load):
    queries, _ = load(ingest.load_queries, {10: "cat\t ", 9: "robot\n\ndog\n"})
    assert queries == [
        (0, 9, 0, "robot"),
        (1, 9, 1, ""),
        (2, 9, 2, "dog"),
        (3, 10, 0, "cat\t "),
    ]


def test_load_friend_lists(load):
    accepted, rejected = load(
        ingest.load_friend_lists, {1: "6\t\n7\n8\t,9, 9,8,,9\tmore"}
    )
    assert accepted == [(1, 0, "6", []), (1, 2, "8", ["9", " 9", "8", "9"])]
    assert rejected == [(1, 1)]


def test_messages_round_trip_through_csv(load):
    records = [
        ("ham", 'say "hi", ok'),
        ("a,b", "back\\"),
        (None, " x "),
        ('"', 'y"' * 50_000),
    ]
    body = io.StringIO()
    csv.writer(body).writerows([("Category", "Message"), *records])
    accepted, rejected = load(ingest.load_messages, {1: body.getvalue()})
    assert ([row[2:] for row in accepted], rejected) == (records, [])


def test_malformed_csv_records_are_rejected(load):
    lines = [
        "Category,Message",
        "ham",
        'ham,"open',
        "",
        "a,b,c",
        '"a"b,c',
        'ham,5" nail',
        '"",',
    ]
    accepted, rejected = load(ingest.load_messages, {1: "\n".join(lines)})
    assert accepted == [(1, 6, "ham", '5" nail'), (1, 7, None, None)]
    assert rejected == [(1, 1), (1, 2), (1, 4), (1, 5)]


@pytest.fixture(scope="module")
def uploaded(spark, data_dirs, tmp_path_factory):
    """Batch-load generated and malformed uploads; return the input rows, data folder and output store."""
    rows = sorted_rows(
        pq.read_table(Path(data_dirs["sf0.01"]) / "upload_files.parquet")
    )
    malformed = [
        (feed, body) for feed in [*LOADERS, "unknown"] for body in MALFORMED_BODIES
    ]
    rows += [(-1 - i, *upload) for i, upload in enumerate(malformed)]
    folder = tmp_path_factory.mktemp("uploads")
    write_table(folder / "upload_files.parquet", "upload_files", rows)
    ingest.load_uploads(
        spark, str(folder / "upload_files.parquet"), str(folder / "out")
    )
    return rows, folder, TableStore(spark, folder / "out")


@pytest.mark.parametrize("name", LOADERS)
def test_folder_and_table_ingestion_match_reference_parser(load, uploaded, name):
    (rows, _, store), (job, table_name) = uploaded, LOADERS[name]
    files = {file_id: body or "" for file_id, feed, body in rows if feed == name}
    accepted, rejected = parse_feed_files(name, files)
    assert load(job, files) == (accepted, rejected)
    assert sorted_rows(store.read(table_name)) == accepted
    rejected_df = store.read("rejected_lines").filter(f"feed = '{name}'")
    assert sorted_rows(rejected_df.select("file_id", "line_no")) == rejected


def test_audit_accounts_for_every_line_of_malformed_files(uploaded):
    _, folder, store = uploaded
    assert_matches_sql(store.read("files"), feeds_sql.AUDIT_UPLOADS, folder)
    assert_matches_sql(store.read("rejected_lines"), feeds_sql.REJECTED_UPLOADS, folder)


def test_out_of_order_ingestion_matches_reference_parser(spark, uploaded, tmp_path):
    rows, full_data_dir, _ = uploaded
    # Files with the highest ids arrive first, so the second batch must take precedence over the first.
    rows_desc = sorted(rows, key=lambda row: -row[0])
    output = str(tmp_path / "out")
    for batch_id, files in enumerate(
        (rows_desc[: len(rows) // 2], rows_desc[len(rows) // 2 :])
    ):
        write_table(
            tmp_path / "upload_files.parquet" / f"{batch_id}.parquet",
            "upload_files",
            files,
        )
        report = streams.track_uploads(spark, str(tmp_path), output)
    store = TableStore(spark, output)
    assert_matches_sql(report, feeds_sql.AUDIT_UPLOADS, full_data_dir)
    assert_matches_sql(
        store.read("rejected_lines"), feeds_sql.REJECTED_UPLOADS, full_data_dir
    )
    views = {"titles": read_titles, "queries": read_queries}
    for name, (_, table_name) in LOADERS.items():
        loaded = views[name](store) if name in views else store.read(table_name)
        files = {file_id: body or "" for file_id, feed, body in rows if feed == name}
        assert sorted_rows(loaded) == parse_feed_files(name, files)[0]


def test_late_file_with_lower_id_updates_titles_query_ids_and_duplicates(
    spark, tmp_path
):
    early = [(20, "titles", "1\tx\tRemake\n2\tx\tOther"), (21, "queries", "cat\ndog")]
    late = [(10, "titles", "1\tx\tOriginal"), (11, "queries", "cat\ndog")]
    for batch_id, files in enumerate((early, late)):
        write_table(
            tmp_path / "upload_files.parquet" / f"{batch_id}.parquet",
            "upload_files",
            files,
        )
        report = streams.track_uploads(spark, str(tmp_path), str(tmp_path / "out"))
    store = TableStore(spark, tmp_path / "out")
    assert sorted_rows(read_titles(store)) == [("1", "Original", 2), ("2", "Other", 1)]
    assert [row[:2] for row in sorted_rows(read_queries(store))] == [
        (0, 11),
        (1, 11),
        (2, 21),
        (3, 21),
    ]
    assert sorted_rows(
        report.filter("copy_of IS NOT NULL").select("file_id", "copy_of")
    ) == [(21, 11)]


def test_readers_return_no_rows_before_first_file_arrives(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    assert [
        sorted_rows(read(store)) for read in (read_files, read_titles, read_queries)
    ] == [[]] * 3


def test_compressed_and_uncompressed_files_use_same_line_numbering(spark, feed):
    folder = feed({2: "c"})
    (Path(folder) / "1.txt.gz").write_bytes(gzip.compress("\ufeffa\r\nb\n".encode()))
    lines = read_lines(spark, folder, NUMBER_IN_FILE_NAME, positions=True)
    assert sorted_rows(lines) == [(1, 0, 0, "a"), (1, 1, 1, "b"), (2, 0, 2, "c")]


@pytest.mark.parametrize(
    ("write", "parse", "schema", "n_written"),
    [
        (
            sinks.write_summaries,
            feeds.parse_summaries,
            "doc_id string, summary string",
            9 * 9,
        ),
        (sinks.write_adjacency, feeds.parse_adjacency, ADJACENCY_SCHEMA, 9 * 8),
        (
            sinks.write_messages,
            feeds.parse_messages,
            "category string, message string",
            11 * 11,
        ),
    ],
)
def test_each_row_round_trips_or_is_rejected_by_sink(
    spark, table, tmp_path, write, parse, schema, n_written
):
    records = [
        (a, [b, "c"] if "array" in schema else b)
        for a in EDGE_CASE_FIELDS
        for b in EDGE_CASE_FIELDS
    ]
    df = table(schema, *records)
    folder = str(tmp_path / "feed")
    rejected_df = write(df, folder).drop("reason")
    parsed_df = parse(read_lines(spark, folder)).accepted.select(df.columns)
    assert parsed_df.count() == n_written
    assert sorted(map(repr, parsed_df.union(rejected_df).collect())) == sorted(
        map(repr, df.collect())
    )
