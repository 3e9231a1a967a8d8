"""Tests for streaming jobs with out-of-order input files and a crash and restart between batches."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from inkweave.jobs import streams
from inkweave.jobs.search import build_index
from inkweave.jobs.spam import train_filter
from inkweave.queries import messages_sql, streams_sql
from inkweave.queries.streams import stream_row_ids
from inkweave.sources.store import TableStore
from inkweave.sources.tables import stream_table, table_path
from inkweave.streaming import sessions
from tests.awkward import generate_edge_case_tables, write_table
from tests.comparison import assert_matches_sql, sorted_rows

STREAMED_TABLES = (
    "text_messages",
    "search_log",
    "summary_edits",
    "upload_files",
    "friend_events",
)
EXPECTED_SQL = {
    "filter_messages": streams_sql.STREAM_SPAM_FILTER,
    "track_word_counts": streams_sql.STREAM_MODEL_COUNTS,
    "answer_searches": streams_sql.STREAM_SEARCH,
    "raise_alerts": streams_sql.STREAM_QUERY_ALERTS,
    "track_index": streams_sql.EDITED_INDEX + "SELECT * FROM dictionary",
    "track_trends": streams_sql.STREAM_QUERY_TRENDS,
    "track_sessions": streams_sql.STREAM_SEARCH_SESSIONS,
    "track_entities": streams_sql.STREAM_ENTITY_COUNTS,
    "track_friend_counts": streams_sql.STREAM_FRIEND_COUNTS,
    "track_follow_ups": streams_sql.STREAM_NEW_FRIEND_MESSAGES,
    "track_uploads": streams_sql.STREAM_UPLOADS,
}


class CrashingStore(TableStore):
    """A store that fails once after committing batch 1, before Spark checkpoints it as complete."""

    def commit(self, changes, **properties):
        super().commit(changes, **properties)
        if properties.get("batch_id") == 1:
            raise RuntimeError("simulated crash")
        return self


def write_input_batch(input_dir: Path, batch_index: int) -> None:
    """Write one third of each streamed table's unordered rows to a new file."""
    for name, rows in generate_edge_case_tables().items():
        if name in STREAMED_TABLES:
            write_table(
                input_dir / f"{name}.parquet" / f"{batch_index}.parquet",
                name,
                rows[batch_index::3],
            )
        elif batch_index == 0:
            write_table(input_dir / f"{name}.parquet", name, rows)


@pytest.fixture(scope="module")
def resumed(spark, data_dirs, tmp_path_factory):
    """Run the jobs concurrently and return futures for their final results and output directories."""
    full_data_dir = data_dirs["awkward"]
    models_dir = tmp_path_factory.mktemp("models")
    stop_words = table_path(full_data_dir, "stop_words")
    model = f"{models_dir}/spam"
    index = f"{models_dir}/index"
    train_filter(spark, table_path(full_data_dir, "text_messages"), model, stop_words)
    build_index(spark, table_path(full_data_dir, "plot_summaries"), index, stop_words)
    extra_options = {
        "filter_messages": {"model": model},
        "answer_searches": {"index": index},
    }

    def run_with_restarts(name, job_dir):
        job = getattr(streams, name)
        input_dir = job_dir / "data"
        options = {
            "data": str(input_dir),
            "output": str(job_dir / "out"),
            **extra_options.get(name, {}),
        }
        write_input_batch(input_dir, 0)
        job(spark, **options)
        write_input_batch(input_dir, 1)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            job(spark, **options)
        write_input_batch(input_dir, 2)
        job(spark, **options)
        return job(spark, **options).drop("message").toArrow(), job_dir / "out"

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(streams, "TableStore", CrashingStore)
        job_names = [*EXPECTED_SQL, "number_messages"]
        return {
            name: pool.submit(run_with_restarts, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_result_is_unaffected_by_batching_crashes_and_redelivery(
    job, resumed, data_dirs
):
    assert_matches_sql(
        resumed[job].result()[0], EXPECTED_SQL[job], data_dirs["awkward"]
    )


def test_messages_are_written_exactly_once_to_category_folder(spark, resumed):
    predictions, output_dir = resumed["filter_messages"].result()
    for category in ("ham", "spam"):
        category_df = spark.read.parquet(f"{output_dir}/category-{category}/*")
        assert category_df.groupBy("predicted_category").count().collect() == [
            (category, predictions["predicted_category"].to_pylist().count(category))
        ]


def test_row_ids_are_contiguous_in_arrival_order_after_crash_and_redelivery(resumed):
    messages, ordered_ids = generate_edge_case_tables()["text_messages"], []
    for batch_index in range(3):
        batch = sorted(
            (sent_at is None, sent_at, id_)
            for id_, *_, sent_at in messages[batch_index::3]
        )
        ordered_ids += [id_ for *_, id_ in batch]
    expected = [(id_, row_id) for row_id, id_ in enumerate(dict.fromkeys(ordered_ids))]
    assert len(expected) < len(ordered_ids)
    assert sorted_rows(resumed["number_messages"].result()[0]) == sorted(expected)


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_row_ids_follow_send_time_within_single_batch(spark, data_dir):
    assert_matches_sql(
        stream_row_ids(spark, data_dir), messages_sql.ASSIGN_ROW_IDS, data_dir
    )


def test_rejects_store_with_missing_checkpoint(spark, data_dirs, tmp_path):
    TableStore(spark, tmp_path).commit({}, batch_id=4)
    with pytest.raises(RuntimeError, match="where to resume"):
        streams.track_sessions(spark, data_dirs["awkward"], str(tmp_path))


def test_running_stream_picks_up_new_files(spark, data_dirs, tmp_path):
    store = TableStore(spark, tmp_path / "out")
    write_input_batch(tmp_path, 0)
    stream_df = stream_table(spark, str(tmp_path), "search_log", files_per_batch=1)
    streaming_query = sessions.track_sessions(
        stream_df, store, every="100 milliseconds"
    )
    try:
        streaming_query.processAllAvailable()
        for batch_index in (1, 2):
            write_input_batch(tmp_path / "landing", batch_index)
            batch_path = Path("search_log.parquet") / f"{batch_index}.parquet"
            (tmp_path / batch_path).hardlink_to(tmp_path / "landing" / batch_path)
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    expected_sql = streams_sql.STREAM_SEARCH_SESSIONS
    assert_matches_sql(
        sessions.read_sessions(store), expected_sql, data_dirs["awkward"]
    )
