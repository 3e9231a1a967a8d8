"""Synthetic data generators, reference search results and a shuffle size assertion."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import product
from pathlib import Path
from random import Random
from threading import Event, Thread

import numpy as np
from pyspark.sql import SparkSession

DOCUMENT_SCHEMA = "doc_id bigint, text string"
QUERY_SCHEMA = "query_id bigint, text string"
WORDS = ["".join(letters) for letters in product("bcdfghklmn", "aeiou", "prstvwxz")]


def generate_texts(
    n_texts: int, words_per_text: int, vocab_size: int, seed: int = 1
) -> list[str]:
    rng = Random(seed)
    return [
        " ".join(rng.choices(WORDS[:vocab_size], k=words_per_text))
        for _ in range(n_texts)
    ]


def generate_friend_lists(n_users: int, max_friends: int) -> list[tuple[int, str, str]]:
    rng = Random(1)
    friends = (
        rng.sample(range(n_users), rng.randint(1, max_friends)) for _ in range(n_users)
    )
    return [
        (user, str(user), ",".join(map(str, ids))) for user, ids in enumerate(friends)
    ]


def tfidf_cosines(queries: list[str], documents: list[str]) -> np.ndarray:
    """Return the TF-IDF cosine similarity of every query to every document."""
    vocabulary = sorted({word for document in documents for word in document.split()})
    counts = np.array(
        [[text.count(word) for word in vocabulary] for text in documents + queries]
    )
    weights = counts * np.log(
        len(documents) / (counts[: len(documents)] > 0).sum(axis=0)
    )
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    return unit_vectors[len(documents) :] @ unit_vectors[: len(documents)].T


def top_k_hits(scores: np.ndarray, k: int) -> list[tuple[int, int, int, float]]:
    """Return the top `k` `(query_id, rank, doc_id, score)` hits per query, breaking ties by lowest `doc_id`."""
    top_doc_ids = np.argsort(-scores.round(6), axis=1, stable=True)[:, :k].tolist()
    return [
        (query_id, rank, doc_id, float(scores[query_id, doc_id]))
        for query_id, doc_ids in enumerate(top_doc_ids)
        for rank, doc_id in enumerate(doc_ids, start=1)
    ]


@contextmanager
def shuffling_at_most(spark: SparkSession, kilobytes: int) -> Iterator[None]:
    """Assert that the shuffle files written during the block total at most `kilobytes`."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    stop_event = Event()

    def record_file_sizes() -> None:
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size

    def poll_file_sizes() -> None:
        # Poll because Spark may delete shuffle files as soon as their job finishes.
        while not stop_event.wait(0.05):
            record_file_sizes()

    polling_thread = Thread(target=poll_file_sizes)
    polling_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        polling_thread.join()
    record_file_sizes()
    shuffled_kb = sum(file_sizes.values()) // 1000
    assert shuffled_kb <= kilobytes, f"{shuffled_kb} kB were shuffled"
