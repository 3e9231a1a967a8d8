"""Extract the main text of web pages by comparing pages from the same host.

Pages are parsed map-side, so only their visible-text trees are shuffled. Large hosts are salted
across many tasks, and each task aligns its sorted pages in size-bounded cohorts.

This runs in two passes. The first shuffles only text fingerprints and counts them across all pages
of a host to identify boilerplate. The second sends each shard the boilerplate fingerprints that
occur in it and extracts the main text.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from inkweave.llm.batches import map_texts
from inkweave.llm.html_tree import Node, parse
from inkweave.llm.url_filter import extract_host
from inkweave.llm.wrappers import (
    MIN_ARTICLES,
    is_constant,
    extract_main_texts,
    outline,
    collect_observations,
)
from inkweave.plans.joins import lookup
from inkweave.plans.parallelism import MAX_TASKS, estimate_task_count
from inkweave.plans.staging import stage, stage_with_totals

COHORT_PAGES = 32
COHORT_CHARS = 8_000_000
# Target pages per task. Tasks get fewer when the average page size exceeds `PAGE_BYTES`.
PAGES_PER_TASK, PAGE_BYTES = 5000, 2048
SHARDS_PER_TASK = 8
ROWS_PER_BATCH = 256
SIGHTINGS_PER_BATCH = 10_000
SIGHTINGS = pa.schema(
    [
        (name, pa.int64())
        for name in ("site", "salt", "path", "text", "article", "n_rivals")
    ]
    + [("is_apart", pa.bool_())]
)

Page = dict[str, object]


def _parse_html_column(parser: Callable[[str], object]) -> Column:
    encoder = json.JSONEncoder(
        ensure_ascii=False, check_circular=False, separators=(",", ":")
    )

    def parse_to_json(pages: pa.Array) -> pa.Array:
        trees = (encoder.encode(parser(page)) for page in pages.to_pylist())
        return pa.array(trees, pa.string())

    return map_texts(parse_to_json, "string", "html").alias("tree")


def _deserialise_node(fields: list) -> Node:
    return Node(
        *fields[:3], [_deserialise_node(child) for child in fields[3]], fields[4]
    )


def _batch_pages(pages: Iterable[Page]) -> Iterator[list[Page]]:
    """Yield cohorts of `COHORT_PAGES` pages. The last absorbs the remainder so pages have peers."""
    buffer, n_chars = [], 0
    for page in pages:
        if len(buffer) == 2 * COHORT_PAGES or n_chars > COHORT_CHARS:
            yield buffer[:COHORT_PAGES]
            buffer = buffer[COHORT_PAGES:]
            n_chars = sum(len(buffered_page["tree"]) for buffered_page in buffer)
        buffer.append(page)
        n_chars += len(page["tree"])
    yield buffer


def _shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Iterator[Page]]]:
    rows = chain.from_iterable(
        batch.slice(offset, ROWS_PER_BATCH).to_pylist()
        for batch in batches
        for offset in range(0, len(batch), ROWS_PER_BATCH)
    )
    return groupby(rows, itemgetter("site", "salt"))


def _pop_trees(cohort: list[Page]) -> Iterator[list]:
    return (json.loads(page.pop("tree")) for page in cohort)


def _emit_text_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        (*key, *occurrence)
        for key, shard in _shards(batches)
        for cohort in _batch_pages(shard)
        for occurrence in collect_observations(
            (article, _deserialise_node(tree)) for article, tree in _pop_trees(cohort)
        )
    )
    for batch in batched(rows, SIGHTINGS_PER_BATCH):
        yield pa.record_batch(list(zip(*batch, strict=True)), schema=SIGHTINGS)


def _find_boilerplate_texts(pages_df: DataFrame, n_tasks: int) -> DataFrame:
    """Return `(site, salt, path, constant, n_articles)` per boilerplate text and shard it occurs in.

    Counts are partially aggregated before the shuffle. A host has at most `MAX_TASKS` salts.
    """
    counts_df = stage(
        pages_df.select(
            "site",
            "salt",
            "draw",
            _parse_html_column(lambda page: outline(parse(page))),
        )
        .repartition(n_tasks, "site", "salt")
        .sortWithinPartitions("site", "salt", "draw", "tree")
        .mapInArrow(_emit_text_occurrences, from_arrow_schema(SIGHTINGS))
        .groupBy("site", "path", "text")
        .agg(
            F.count_distinct("article").alias("n_articles"),
            F.sum("n_rivals").alias("n_rivals"),
            F.bool_or("is_apart").alias("is_apart"),
            F.collect_set("salt").alias("salts"),
        )
        .where(f"n_articles >= {MIN_ARTICLES}")
    )
    path_counts_df = counts_df.where("text IS NULL").selectExpr(
        "site", "path", "n_articles AS n_with_path"
    )
    return (
        lookup(counts_df.where("text IS NOT NULL"), path_counts_df, ["site", "path"])
        .where(
            is_constant(
                *map(F.col, ("n_articles", "n_with_path", "n_rivals", "is_apart"))
            )
        )
        .selectExpr(
            "site", "explode(salts) AS salt", "path", "text AS constant", "n_articles"
        )
    )


def _extract_partition(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Extract each page's main text. A shard's boilerplate rows (null `tree`) must come first."""
    output_rows: list[Page] = []
    for _, shard in _shards(batches):
        boilerplate_counts = {}
        while (row := next(shard))["tree"] is None:
            boilerplate_counts[row["path"], row["constant"]] = row["n_articles"]
        for cohort in _batch_pages(chain([row], shard)):
            texts = extract_main_texts(
                list(map(_deserialise_node, _pop_trees(cohort))), boilerplate_counts
            )
            output_rows += (
                {**page, "text": text} for page, text in zip(cohort, texts, strict=True)
            )
            if (
                len(output_rows) >= ROWS_PER_BATCH
                or sum(map(len, texts)) > COHORT_CHARS / COHORT_PAGES
            ):
                yield pa.RecordBatch.from_pylist(output_rows, schema)
                output_rows = []
    yield pa.RecordBatch.from_pylist(output_rows, schema)


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return `(page_id, url, text, n_chars)` for each input row `(page_id, url, html)`.

    `text` contains the article's blocks in document order, one per line. It is empty if the page
    has no article blocks or its HTML is null. A page with no peers is extracted using only its own
    markup and text. Pages without a host are grouped as one host. Duplicate rows each produce a
    result, and never cause their article to be classified as boilerplate. The output is independent
    of row order and partitioning. Aligning two lists of dissimilar siblings takes O(n * m) time.
    """
    pages_df = pages_df.select(
        "page_id",
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        "html",
        F.xxhash64(extract_host("url")).alias("site"),
    )
    load = F.expr(
        f"greatest(count(*), sum(octet_length(html)) DIV {PAGE_BYTES}) AS load"
    )
    sites_df, totals = stage_with_totals(
        pages_df.groupBy("site").agg(load), n="coalesce(sum(load), 0)"
    )
    # Fewer than `MAX_TASKS` hosts can exceed this load, which bounds the broadcast size.
    shard_load = max(PAGES_PER_TASK // SHARDS_PER_TASK, totals["n"] // MAX_TASKS + 1)
    large_sites_df = sites_df.where(f"load > {shard_load}")
    page_hash = F.xxhash64("page_id", "url")
    output_schema = pages_df.select("page_id", "url").schema.add("text", "string")
    arrow_schema = to_arrow_schema(output_schema)
    salt = F.pmod(page_hash, F.expr(f"coalesce(ceil(load / {shard_load}), 1)"))
    pages_df = pages_df.join(F.broadcast(large_sites_df), "site", "left")
    pages_df = pages_df.withColumns({"salt": salt, "draw": page_hash})
    n_tasks = estimate_task_count(pages_df.sparkSession, totals["n"], PAGES_PER_TASK)
    return (
        pages_df.select("site", "salt", "page_id", "url", _parse_html_column(parse))
        .unionByName(
            _find_boilerplate_texts(pages_df, n_tasks), allowMissingColumns=True
        )
        .repartition(n_tasks, "site", "salt")
        .sortWithinPartitions(
            "site", "salt", F.col("tree").isNotNull(), page_hash, "tree"
        )
        .mapInArrow(
            lambda batches: _extract_partition(batches, arrow_schema), output_schema
        )
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )
