"""Repair conversations of any length using the minimum-cost edits from `turn_edits`.

Turns are range-sorted once and packed into size-bounded segments, so a very large conversation is
spread across many tasks. A segment that holds a whole conversation is repaired independently.
Partial segments need context from their neighbours: each is reduced to a 4 x 4 transition matrix,
and only these small summaries are scanned, backwards to compute the remaining cost and forwards to
compute each segment's entry state.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructField, StructType

from inkweave.functions.literals import text_literal
from inkweave.llm import turn_edits
from inkweave.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    to_struct_array,
    slice_by_size,
    counts_to_offsets,
)
from inkweave.llm.corpus import sanitise_text
from inkweave.llm.turn_edits import (
    BLANK,
    DUPLICATE,
    SOUND,
    TRUNCATED,
    EditCosts,
    find_min_cost_edits,
)
from inkweave.plans.joins import lookup
from inkweave.plans.staging import stage

WHITE_SPACE = " \t\n\x0b\x0c\r"
BYTES_PER_TURN = 64
# Length of the text prefix in the sort key. Kept short, as Spark samples sort keys to the driver.
PREFIX_CHARS = 48
DIGESTS_PER_BATCH = 4096
# Context columns for a segment that holds a whole conversation.
DEFAULT_SEGMENT_CONTEXT = (
    "'' AS initial_before",
    "bigint(NULL) AS turn_before",
    "CAST(NULL AS array<double>) AS ahead",
    f"array({turn_edits.START}L, 0L) AS entry",
)


def _sort_and_flag_turns(turns_df: DataFrame) -> DataFrame:
    """Range-sort turns, adding the role's initial and a blank/truncated/sound `fault` flag."""
    last_char = f"right(TRIM(TRAILING {text_literal(WHITE_SPACE)} FROM text), 1)"
    fault_expr = f"""CASE WHEN {last_char} IN ('.', '!', '?') THEN '{SOUND}'
                     WHEN {last_char} = '' THEN '{BLANK}' ELSE '{TRUNCATED}' END"""
    text_cols = (sanitise_text(column).alias(column) for column in ("role", "text"))
    # Break ties on the source partition ID so that identical rows can be split across partitions.
    tiebreakers = F.left("text", F.lit(PREFIX_CHARS)), F.xxhash64("text"), "origin"
    return (
        turns_df.select("conv_id", F.col("turn").cast("bigint"), *text_cols)
        .withColumn("origin", F.spark_partition_id())
        .orderBy("conv_id", "turn", "role", *tiebreakers)
        .selectExpr(
            "* EXCEPT (origin)",
            "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?') AS initial",
            f"{fault_expr} AS fault",
        )
    )


def _pack_turns(turns: pa.RecordBatch) -> pa.RecordBatch:
    """Pack sorted turns into one segment per conversation. The first and last may be partial."""
    conv_codes = turns["conv_id"].dictionary_encode(null_encoding="encode").indices
    counts = np.bincount(conv_codes)
    indices = np.arange(len(turns))
    messages = pa.table(
        [conv_codes, turns["role"], turns["text"], indices], ["c", "r", "t", "place"]
    )
    first_seen = messages.group_by(["c", "r", "t"], use_threads=False).aggregate(
        [("place", "min")]
    )
    is_first_or_blank = pc.or_(
        np.isin(indices, first_seen["place_min"]), pc.equal(turns["fault"], BLANK)
    )
    faults = pc.if_else(is_first_or_blank, turns["fault"], DUPLICATE)
    return pa.record_batch(
        {
            "conv_id": turns["conv_id"].take(counts_to_offsets(counts)[:-1]),
            "is_whole": ~np.isin(np.arange(len(counts)), [0, len(counts) - 1]),
            "initials": pc.binary_join(to_list_array(turns["initial"], counts), ""),
            "faults": pc.binary_join(to_list_array(faults, counts), ""),
            **{
                f"{name}s": to_list_array(turns[name], counts)
                for name in ("turn", "role", "text")
            },
        }
    )


def _build_segments(turns_df: DataFrame, segment_bytes: int) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy() + BYTES_PER_TURN
            yield from (
                _pack_turns(batch[chunk])
                for chunk in slice_by_size(sizes, segment_bytes)
            )

    sorted_df = _sort_and_flag_turns(turns_df)
    schema = f"""conv_id {sorted_df.dtypes[0][1]}, is_whole boolean, initials string, faults string,
        turns array<bigint>, roles array<string>, texts array<string>"""
    segments_df = sorted_df.mapInArrow(pack_partition, schema)
    return stage(segments_df.withColumn("segment", F.monotonically_increasing_id()))


def _flag_cross_segment_duplicates(partial_df: DataFrame) -> DataFrame:
    """Flag duplicates across segments. Return `(conv_id, segment, initials, faults, last_turn)`."""
    turns_df = partial_df.selectExpr(
        "conv_id",
        "segment",
        """posexplode(arrays_zip(turns, roles, texts, split(initials, ''), split(faults, '')))
           AS (place, row)""",
    ).selectExpr(
        "conv_id",
        "segment",
        "place",
        "row.turns AS turn",
        "row.`3` AS initial",
        "row.`4` AS fault",
        "unhex(sha2(to_json(struct(conv_id, row.roles, row.texts)), 256)) AS said",
    )
    first_seen_df = turns_df.groupBy("said").agg(F.expr("min(segment) AS first"))
    fault_expr = (
        f"if(segment > first AND fault != '{BLANK}', '{DUPLICATE}', fault) AS fault"
    )
    return (
        lookup(turns_df, first_seen_df, "said")
        .groupBy("conv_id", "segment")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(place, initial, {fault_expr}))) AS symbols"
            ),
            F.expr("max(turn) AS last_turn"),
        )
        .selectExpr(
            "* EXCEPT (symbols)",
            "array_join(symbols.initial, '') AS initials",
            "array_join(symbols.fault, '') AS faults",
        )
    )


def _map_segments(func: Callable[..., Any], return_type: str, *columns: str) -> Column:
    def map_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(map(func, *(array.to_pylist() for array in arrays)))

    return F.arrow_udf(map_batch, return_type)(*columns)


def _prefix_scan_segments(
    summaries_df: DataFrame,
    order: Column,
    step: Callable[[Any, Any], Any],
    initial: Any,
    field: pa.Field,
) -> DataFrame:
    """Replace `summary` with `field`, an exclusive prefix scan of `step` per conversation."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_conv_id, acc = object(), initial
        for batch in batches:
            prefixes = []
            for row in batch.select(["conv_id", "summary"]).to_pylist():
                prefixes.append(acc if row["conv_id"] == prev_conv_id else initial)
                prev_conv_id = row["conv_id"]
                acc = step(row["summary"], prefixes[-1])
            yield batch.drop_columns("summary").append_column(
                field, pa.array(prefixes, field.type)
            )

    base_schema = summaries_df.drop("summary").schema
    return (
        summaries_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", order)
        .mapInArrow(
            scan_partition,
            StructType(
                [*base_schema, StructField(field.name, from_arrow_type(field.type))]
            ),
        )
    )


def _compute_segment_context(partial_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute conversation-wide `faults` and the `DEFAULT_SEGMENT_CONTEXT` columns per `segment`.

    `ahead` holds the remaining costs and is null for a conversation's last segment. `entry` holds
    the entry state and the number of repaired turns that precede the segment.
    """

    def compute_transitions(initials: str, faults: str) -> list[list[float]]:
        return [
            list(map(float, row))
            for row in turn_edits.compute_transition_matrix(costs, initials, faults)
        ]

    def step_backward(matrix: list[list[float]], remaining: tuple | None) -> tuple:
        return turn_edits.ahead_of(
            tuple(map(tuple, matrix)),
            remaining or turn_edits.compute_terminal_costs(costs),
        )

    def compute_exits(
        initials: str, faults: str, remaining: list[float] | None
    ) -> list[list[int]]:
        exit_costs = remaining and tuple(remaining)
        solutions = (
            find_min_cost_edits(costs, initials, faults, s, exit_costs)
            for s in turn_edits.STATES
        )
        return [[edits.state, len(edits.speakers)] for edits in solutions]

    def step_forward(
        exits_by_state: list[list[int]], entry: tuple[int, int]
    ) -> tuple[int, int]:
        state, n_turns = exits_by_state[entry[0]]
        return state, entry[1] + n_turns

    flagged_df = stage(_flag_cross_segment_duplicates(partial_df))
    summary = _map_segments(
        compute_transitions, "array<array<double>>", "initials", "faults"
    )
    remaining_costs_df = _prefix_scan_segments(
        flagged_df.select("conv_id", "segment", summary.alias("summary")),
        F.desc("segment"),
        step_backward,
        None,
        pa.field("ahead", pa.list_(pa.float64())),
    )
    summary = _map_segments(
        compute_exits, "array<array<bigint>>", "initials", "faults", "ahead"
    )
    window = "OVER (PARTITION BY conv_id ORDER BY segment)"
    entry_states_df = _prefix_scan_segments(
        flagged_df.join(remaining_costs_df.drop("conv_id"), "segment")
        .withColumns(
            {"summary": summary, "last_initial": F.right("initials", F.lit(1))}
        )
        .selectExpr(
            "conv_id",
            "segment",
            f"lag(last_initial, 1, '') {window} AS initial_before",
            f"lag(last_turn) {window} AS turn_before",
            "ahead",
            "summary",
        ),
        F.asc("segment"),
        step_forward,
        (turn_edits.START, 0),
        pa.field("entry", pa.list_(pa.int64())),
    )
    return stage(
        flagged_df.select("segment", "faults").join(
            entry_states_df.drop("conv_id"), "segment"
        )
    )


def _apply_edits(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add `audit`, `cost` and the array of `repaired` turns. Text is never passed to the UDF."""

    def compute_edits(
        initials: pa.Array, faults: pa.Array, states: pa.Array, exit_costs: pa.Array
    ) -> pa.Array:
        inputs = zip(
            *(a.to_pylist() for a in (initials, faults, states, exit_costs)),
            strict=True,
        )
        inputs = [
            (*args, remaining and tuple(remaining)) for *args, remaining in inputs
        ]
        solutions = {args: find_min_cost_edits(costs, *args) for args in set(inputs)}
        audits, speakers, total_costs, _ = zip(*map(solutions.get, inputs), strict=True)
        ops = np.array(list("".join(audits)))
        keep_mask = ops != turn_edits.DELETE
        counts = np.array(list(map(len, speakers)))
        offsets = counts_to_offsets(pc.binary_length(initials).to_numpy())[:-1]
        source_indices = (np.cumsum(ops != turn_edits.INSERT) - 1)[
            keep_mask
        ] - offsets.repeat(counts)
        turns = to_struct_array(
            edit=ops[keep_mask],
            speaker=pa.array(list("".join(speakers)), pa.string()),
            place=pa.array(
                source_indices, pa.int32(), mask=ops[keep_mask] == turn_edits.INSERT
            ),
        )
        return to_struct_array(
            audit=pa.array(audits),
            cost=np.array(total_costs),
            t=to_list_array(turns, counts),
        )

    return_type = "audit string, cost bigint, t array<struct<edit string, speaker string, place int>>"
    edits = F.arrow_udf(compute_edits, return_type)(
        "initials", "faults", F.col("entry")[0], "ahead"
    )
    repaired_expr = f"""transform(edits.t, (t, i) -> named_struct(
        'turn', entry[1] + i,
        'role', CASE WHEN t.edit = '{turn_edits.KEEP}' THEN roles[t.place]
                     WHEN t.speaker = 'u' THEN 'user' ELSE 'assistant' END,
        'text', coalesce(texts[t.place], ''),
        'edit', t.edit,
        'original_turn', turns[t.place]))"""
    return segments_df.withColumn("edits", edits).selectExpr(
        "* EXCEPT (edits)", "edits.audit", "edits.cost", f"{repaired_expr} AS repaired"
    )


def _compute_streaming_digests(transcripts_df: DataFrame) -> DataFrame:
    """Hash `(conv_id, segment, transcript)` into `(conv_id, digest)`, one segment at a time."""
    output_schema = StructType([*transcripts_df.select("conv_id").schema]).add(
        "digest", "string"
    )
    arrow_schema = to_arrow_schema(output_schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        rows = chain.from_iterable(
            zip(b[0].to_pylist(), b[1], strict=True) for b in batches
        )
        for conv_id, segments in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(segments)[1].as_buffer())
            for _, transcript in segments:
                digest.update(b"\n")
                digest.update(transcript.as_buffer())
            yield {"conv_id": conv_id, "digest": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    sorted_df = transcripts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_df.select("conv_id", "transcript").mapInArrow(
        hash_partition, output_schema
    )


@dataclass(frozen=True)
class ConversationRepairs:
    """Repaired segments: `whole` holds complete conversations, `parts` possibly partial ones."""

    whole: DataFrame
    parts: DataFrame

    @classmethod
    def of(
        cls,
        turns_df: DataFrame,
        costs: EditCosts = EditCosts(),
        segment_bytes: int = SLICE_BYTES,
    ) -> ConversationRepairs:
        """Repair conversations given as `(conv_id, turn, role, text)`. Extra columns are ignored.

        Each turn is flagged with the first fault that applies: blank (empty or only whitespace),
        duplicate (same role and text as an earlier turn) or truncated (does not end in `.`, `!` or
        `?`). Blank and duplicate turns are always deleted. Roles are classified by their first
        letter only. Ties between equal-cost repairs go to the alphabetically first audit string.

        A null role or text is treated as empty, null turn numbers sort first, and rows with a null
        `conv_id` form one conversation. Rows that share a turn number are all included, ordered by
        role, text prefix and then text hash. Empty input produces empty results.
        """
        if min(costs) <= 0:
            raise ValueError("all costs must be positive")
        segments_df = _build_segments(turns_df, segment_bytes)
        whole_df = segments_df.where("is_whole").selectExpr(
            "*", *DEFAULT_SEGMENT_CONTEXT
        )
        partial_df = segments_df.where("NOT is_whole")
        partial_df = partial_df.drop("faults").join(
            _compute_segment_context(partial_df, costs), "segment"
        )
        return cls(_apply_edits(whole_df, costs), _apply_edits(partial_df, costs))

    def turns(self) -> DataFrame:
        """Return `(conv_id, turn, role, text, edit, original_turn)`, renumbered from 0 with no gaps.

        `edit` is K for a kept turn, R for a reassigned role and I for an inserted empty turn.
        """
        return self.whole.unionByName(self.parts).selectExpr(
            "conv_id", "inline(repaired)"
        )

    def report(self) -> DataFrame:
        """Return one row per conversation summarising the faults found and the edits applied.

        `gaps` counts missing turn numbers. `blank`, `duplicate` and `truncated` count turns with
        each fault. `illegal` counts role transitions other than system-user, user-assistant and
        assistant-user. `audit` has one letter per edit: Keep, Rerole, Delete or Insert.
        `repaired_sha256` is the digest of the repaired `role:text` lines. Hashing is sequential, so
        each conversation is hashed in order by a single task.
        """
        transcript = (
            r"array_join(transform(repaired, t -> concat(t.role, ':', t.text)), '\n')"
        )
        non_empty_df = self.parts.where("size(repaired) > 0")
        digests_df = _compute_streaming_digests(
            non_empty_df.selectExpr("conv_id", "segment", f"{transcript} AS transcript")
        )
        speakers = "concat(initial_before, initials)"
        n_turns = "size(array_except(turns, array(turn_before, NULL)))"
        n_legal = f"regexp_count({speakers}, '[sa](?=u)|u(?=a)')"
        span = "CAST(max(array_max(turns)) AS decimal(20)) - min(array_min(turns)) + 1"
        aggregations = {
            "gaps": f"try_cast(coalesce({span} - sum({n_turns}), 0) AS bigint)",
            "blank": f"sum(regexp_count(faults, '{BLANK}'))",
            "duplicate": f"sum(regexp_count(faults, '{DUPLICATE}'))",
            "truncated": f"sum(regexp_count(faults, '{TRUNCATED}'))",
            "illegal": f"sum(length({speakers}) - 1 - {n_legal})",
            "cost": "sum(cost)",
            "audit": "array_join(sort_array(collect_list(struct(segment, audit))).audit, '')",
            "repaired_sha256": "coalesce(max(digest), sha2('', 256))",
        }
        return (
            self.whole.withColumn("digest", F.expr(f"sha2({transcript}, 256)"))
            .unionByName(self.parts, allowMissingColumns=True)
            .unionByName(digests_df, allowMissingColumns=True)
            .groupBy("conv_id")
            .agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggregations.items()))
        )
