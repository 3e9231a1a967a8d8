"""Small input tables covering edge cases. All text is synthetic test data, and much of it is
deliberately malformed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inkweave.sources.tables import SCHEMAS

STOP_WORDS = ["a", "the", "of", "and", "he", "is", "t", "o'er", "back\\slash"]
WORDS = (
    "Anna Boris Petrova Moscow Émile Жанна \U00010400\U00010428 ANNA I The He Of Anna-Lena x-Boris "
    "--Boris Boris- Anna_1 Anna2 \U0001d49cBoris Jose\u0301 O'Hara Anna's isn't we'll n't dog's's "
    "robot robots robo dog dogs cat cot coat war ward space sci-fi r2d2 a/b u.s. café ｚoo "
    "\U00010428oo the of and a is _ __x 42 ½ \U0001f600 Mr. cash prize lunch"
).split()
SEPARATORS = [" "] * 12 + [
    ". ",
    ". ",
    "! ",
    "? ",
    ", ",
    "  ",
    "\t",
    '." ',
    ".\u00a0",
    ".\u2028",
    "\x85",
]
USERS = [*map(str, range(1, 26)), "89", "100", " 7", "é", "\U0001f600", "ｚ"]
CATEGORIES = ["ham"] * 8 + ["spam"] * 4 + [None] * 4 + ["", "Spam", "ham "]
START_TIME = datetime(2024, 3, 1, tzinfo=UTC)


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    """Write rows of the input table `name` as one Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


class _RandomDataGenerator(Random):
    def text(self, max_words: int) -> str | None:
        if self.random() < 0.15:
            return self.choice([None, "", " ", " \t\r", "the of", "...", "robot"])
        n_words = self.randint(1, max_words)
        text = "".join(
            self.choice(WORDS) + self.choice(SEPARATORS) for _ in range(n_words)
        )
        return text if self.random() < 0.3 else text.rstrip(" ")

    def user(self) -> str | None:
        return self.choice([None, "", "new", *["1"] * 12, *USERS])

    def time(self) -> datetime | None:
        """Pick a timestamp, usually on the half hour so gaps and spans often hit exact limits."""
        offset = timedelta(
            minutes=30 * self.randrange(70), microseconds=self.choice([0, 0, 0, 1])
        )
        return None if self.random() < 0.05 else START_TIME + offset

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        )
        self.shuffle(rows)
        return rows

    def tagged_sentence(self, sentence_id: int) -> tuple:
        size = self.randint(0, 7)
        tags = ["O", "O", "B-PERSON", "I-PERSON", "I-ORG", "B", "i-ORG", ""]
        arrays = [
            self.choices(pool, k=size) for pool in (WORDS[:16], ["NOUN", "VERB"], tags)
        ]
        if self.random() < 0.2:
            i = self.randrange(3)
            arrays[i] = self.choice([None, [*arrays[i], "O"], [*arrays[i][1:], None]])
        return sentence_id, *arrays

    def friend_list(self, user: str) -> str | None:
        size = 25 if user in ("1", "2") else self.randint(0, 5)
        entries = self.choices([*USERS, "", "1", "2", "ghost", user], k=size)
        return None if self.random() < 0.05 else ",".join(entries)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate every input table with nulls, duplicates, ties, hot keys and unusual characters."""
    rng = _RandomDataGenerator(seed)
    movies = [*range(1, 40), 100, 5_000_000_000]
    long_word = "abcdefghij" * 4
    plots = [rng.text(14) for _ in range(34)] + [
        long_word,
        long_word[:32],
        long_word[:33] + "z",
    ]
    misspelt = [long_word[1:], long_word + "x", long_word[:31], long_word[:33]]
    misspelt += ["rbot", "dgo", "zoo"]
    queries = [rng.text(4) for _ in range(40)] + [
        "dog dog",
        "robot zebra",
        *plots[:6],
        *misspelt,
    ]
    chain = [(f"c{step}", f"c{step + 1}") for step in range(12)]
    friend_lists = [(user, rng.friend_list(user)) for user in [*USERS, "1", "3", ""]]
    line_numbers = {
        1: range(0, 40_000, 97),
        2: range(500, 530),
        3: range(20),
        5_000_000_000: [3],
    }
    return {
        "stop_words": [(word,) for word in STOP_WORDS],
        "book_lines": rng.with_copies(
            [
                (book, i, rng.text(6))
                for book, numbers in line_numbers.items()
                for i in numbers
            ]
            + [(8, 0, None), (9, 0, " "), (9, 1, "")]
        ),
        "tagged_sentences": rng.with_copies(
            [rng.tagged_sentence(i) for i in range(90)]
        ),
        "plot_summaries": [
            (i, movie, plots[i] if i < len(plots) else rng.choice(plots[:3]))
            for i, movie in enumerate(movies + rng.choices(movies, k=12))
        ],
        "movie_metadata": [
            (
                i,
                rng.choice([*movies, 777]),
                "key",
                rng.text(2),
                rng.choice([None, "1999", "2004-05", "1987-01-02", "199", "١٩٩٩"]),
                rng.choice([None, "Drama", "Drama", "drama", "(none)", "It's \\ odd"]),
            )
            for i in range(70)
        ],
        "summary_edits": rng.with_copies(
            [
                (
                    edit_id,
                    rng.choice([None, 555, 556, 1, 1, 1, *movies[:14]]),
                    rng.choice(
                        ["upsert", "upsert", "upsert", "delete", "Upsert", None]
                    ),
                    rng.text(14),
                    rng.choice([START_TIME, rng.time()]),
                )
                for edit_id in range(60)
            ]
        ),
        "search_queries": list(enumerate(queries + queries[:3])),
        "search_log": rng.with_copies(
            [
                (
                    i,
                    rng.user(),
                    rng.choice(queries),
                    rng.choice([None, *movies]),
                    rng.time(),
                )
                for i in range(260)
            ]
        ),
        "friend_lists": [
            (i, *row) for i, row in enumerate([*friend_lists, *chain, ("5", "c0")])
        ]
        + [(900, "x", "y"), (901, "y", "x,z"), (902, "loner", None)],
        "friend_events": rng.with_copies(
            [
                (
                    event_id,
                    rng.user(),
                    rng.choice(["2", rng.user()]),
                    rng.choice(["add", "add", "add", "remove", "remove", "poke", None]),
                    rng.time(),
                )
                for event_id in range(200)
            ]
        ),
        "text_messages": rng.with_copies(
            [
                (
                    message_id,
                    rng.choice(CATEGORIES),
                    rng.choice([rng.text(8), rng.text(8), "only" + "x" * message_id]),
                    rng.user(),
                    rng.choice(["2", rng.user()]),
                    rng.time(),
                )
                for message_id in range(220)
            ]
            + [
                (i, CATEGORIES[i % 16], "lunch " * 600, "1", "2", START_TIME)
                for i in range(300, 306)
            ]
        ),
        "upload_files": [
            (i, "book" if i % 4 else "Book", text and rng.choice(["", "\ufeff"]) + text)
            for i, text in enumerate(rng.text(60) for _ in range(24))
        ],
        "documents": list(enumerate(plots + plots[:4])),
        "benchmark": list(enumerate(queries)),
    }
