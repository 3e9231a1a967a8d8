"""Find minimum-cost edits that make a conversation's roles match `(system? (user assistant)+)?`.

Each turn is a symbol made up of its role initial and fault code. Each symbol has a min-plus
transition matrix over the pattern's four states. Runs of identical symbols are processed with
cached power-of-two matrix powers, and their edits are reconstructed by recursively halving those
powers, so the number of steps is logarithmic in the run length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import add
from typing import NamedTuple

from inkweave.llm.batches import bounded_cache

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Expected next role and the resulting state, indexed by current state.
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
# Role initials of the turns needed to complete the conversation, indexed by final state.
LACKING = ("", "ua", "a", "")
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
DELETE, INSERT, KEEP, REROLE = "DIKR"
CACHE_ENTRIES = 2**16

Symbol = tuple[str, str]
CostVector = tuple[float, ...]
CostMatrix = tuple[CostVector, ...]


class EditCosts(NamedTuple):
    """Positive edit costs. Keeping a turn is free; retaining a truncated one adds `truncated`."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class EditScript(NamedTuple):
    """A sequence of edits: operation codes, resulting role initials, total cost and final state."""

    audit: str
    speakers: str
    cost: int
    state: int


IDENTITY = tuple(tuple(0 if i == j else math.inf for j in STATES) for i in STATES)


def _apply(matrix: CostMatrix, ahead: CostVector) -> CostVector:
    return tuple(min(map(add, row, ahead)) for row in matrix)


def _min_plus_product(first: CostMatrix, second: CostMatrix) -> CostMatrix:
    columns = tuple(zip(*second, strict=True))
    return tuple(_apply(columns, row) for row in first)


@bounded_cache(CACHE_ENTRIES)
def _normalised_product(first: CostMatrix, second: CostMatrix) -> CostMatrix:
    """Return the min-plus product with its minimum entry subtracted.

    Optimal edits depend only on cost differences, and normalising improves the cache hit rate.
    """
    product = _min_plus_product(first, second)
    min_cost = min(map(min, product))
    return tuple(tuple(cost - min_cost for cost in row) for row in product)


@bounded_cache(CACHE_ENTRIES)
def ahead_of(matrix: CostMatrix, ahead: CostVector) -> CostVector:
    """Propagate the cost-to-go `ahead` backwards through `matrix`, normalised to a minimum of 0."""
    costs = _apply(matrix, ahead)
    return tuple(cost - min(costs) for cost in costs)


def compute_terminal_costs(costs: EditCosts) -> CostVector:
    """Return the cost of completing the conversation from each state when no turns remain."""
    return tuple(costs.insert * len(missing_roles) for missing_roles in LACKING)


def _moves(costs: EditCosts, symbol: Symbol, state: int) -> Iterator[EditScript]:
    """Yield the edits that consume one turn."""
    initial, fault = symbol
    yield EditScript(DELETE, "", costs.delete, state)
    if fault not in (BLANK, DUPLICATE):
        penalty = costs.truncated * (fault == TRUNCATED)
        expected_initial = NEXT_ROLE[state][0]
        if initial == expected_initial:
            yield EditScript(KEEP, expected_initial, penalty, NEXT_STATE[state])
        elif initial == "s" and state == START:
            yield EditScript(KEEP, initial, penalty, AFTER_SYSTEM)
        yield EditScript(
            REROLE, expected_initial, costs.rerole + penalty, NEXT_STATE[state]
        )


def _build_insertion(costs: EditCosts, state: int) -> EditScript:
    return EditScript(INSERT, NEXT_ROLE[state][0], costs.insert, NEXT_STATE[state])


def _concat_edits(*scripts: EditScript) -> EditScript:
    audits, speakers, script_costs, states = zip(*scripts, strict=True)
    return EditScript("".join(audits), "".join(speakers), sum(script_costs), states[-1])


def _enumerate_steps(
    costs: EditCosts, symbol: Symbol, state: int
) -> Iterator[EditScript]:
    """Yield `_moves` preceded by up to two insertions; a third would revisit an earlier state."""
    insertions = EditScript("", "", 0, state)
    for _ in range(3):
        yield from (
            _concat_edits(insertions, move)
            for move in _moves(costs, symbol, insertions.state)
        )
        insertions = _concat_edits(
            insertions, _build_insertion(costs, insertions.state)
        )


@bounded_cache(CACHE_ENTRIES)
def _transition_power(costs: EditCosts, symbol: Symbol, level: int) -> CostMatrix:
    """Return the transition matrix for `2 ** level` identical symbols."""
    if level:
        half = _transition_power(costs, symbol, level - 1)
        return _normalised_product(half, half)
    steps_by_state = (list(_enumerate_steps(costs, symbol, state)) for state in STATES)
    return tuple(
        tuple(
            min((s.cost for s in steps if s.state == end_state), default=math.inf)
            for end_state in STATES
        )
        for steps in steps_by_state
    )


@bounded_cache(CACHE_ENTRIES)
def _unrolled(
    costs: EditCosts, symbol: Symbol, level: int, state: int, ahead: CostVector
) -> EditScript:
    """Return the optimal edits for `2 ** level` identical symbols; ties break lexicographically."""
    if not level:
        return min(
            _enumerate_steps(costs, symbol, state),
            key=lambda s: (s.cost + ahead[s.state], s.audit),
        )
    midpoint_costs = ahead_of(_transition_power(costs, symbol, level - 1), ahead)
    first_half = _unrolled(costs, symbol, level - 1, state, midpoint_costs)
    return _concat_edits(
        first_half, _unrolled(costs, symbol, level - 1, first_half.state, ahead)
    )


def _blocks(initials: str, faults: str) -> Iterator[tuple[Symbol, int]]:
    """Split each run of identical symbols into `(symbol, level)` blocks of length `2 ** level`."""
    for symbol, run in groupby(zip(initials, faults, strict=True)):
        length = sum(1 for _ in run)
        yield from (
            (symbol, level)
            for level in range(length.bit_length())
            if length >> level & 1
        )


def compute_transition_matrix(
    costs: EditCosts, initials: str, faults: str
) -> CostMatrix:
    """Return the relative state-to-state costs for a sequence of consecutive turns."""
    return reduce(
        _normalised_product,
        (_transition_power(costs, *block) for block in _blocks(initials, faults)),
        IDENTITY,
    )


def find_min_cost_edits(
    costs: EditCosts,
    initials: str,
    faults: str,
    state: int = START,
    ahead: CostVector | None = None,
) -> EditScript:
    """Return the optimal edits for turns starting in `state`, given the cost-to-go `ahead`.

    If `ahead` is None, these turns end the conversation and any missing final turns are inserted.
    """
    blocks = list(_blocks(initials, faults))
    costs_to_go = [ahead or compute_terminal_costs(costs)]
    for block in reversed(blocks[1:]):
        costs_to_go.append(ahead_of(_transition_power(costs, *block), costs_to_go[-1]))
    scripts = [EditScript("", "", 0, state)]
    for block in blocks:
        scripts.append(_unrolled(costs, *block, scripts[-1].state, costs_to_go.pop()))
    while ahead is None and LACKING[scripts[-1].state]:
        scripts.append(_build_insertion(costs, scripts[-1].state))
    return _concat_edits(*scripts)
