"""State machines for byte-level BPE: a bytes-to-tokens transducer and a streaming UTF-8 decoder."""

from __future__ import annotations

import math
from collections.abc import Mapping

MAX_ARCS = 700_000
REPLACEMENT_CHAR = "\ufffd"
CONTINUATION_BYTES = range(0x80, 0xC0)
# Valid second bytes by UTF-8 lead byte, excluding overlong forms, surrogates and values > U+10FFFF.
SECOND_BYTE_RANGES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}

Tokens = tuple[int, ...]


class BpeTransducer:
    """Encodes bytes in a single left-to-right pass, with one table lookup per byte.

    A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of
    its own bytes (Berglund and van der Merwe, 2023). This defines a nondeterministic transducer:
    match any token, and accept it if it can follow the previous one. Each state here is the set of
    that transducer's active paths. A path holds the tokens accepted but not yet emitted, and the
    bytes of its partially matched token. A token is emitted once all paths agree on it, so the
    lookahead is bounded by the vocabulary rather than by the input length.

    States and arcs are built lazily, and all of them are evicted once `max_arcs` is reached.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = MAX_ARCS):
        self._ranks, self._max_arcs = ranks, max_arcs
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._beginnings = {
            token[:size] for token in ranks for size in range(1, len(token))
        }
        self._arcs: dict[int, tuple[int, Tokens]] = {}
        self._forget()

    def encode(self, pre_token: bytes) -> list[int]:
        """Return the token IDs of a single pre-token."""
        if pre_token in self._ranks:
            return [self._ranks[pre_token]]
        get_arc, state, ids = self._arcs.get, 0, []
        for byte in pre_token:
            state, emitted = get_arc(state + byte) or self._add_arc(state, byte)
            ids += emitted
        ids += self._paths[state][-1]
        return ids

    def lookahead(self) -> int:
        """Return the maximum number of bytes buffered by any state built so far."""
        return max(map(len, self._states))

    def _forget(self) -> None:
        self._arcs.clear()
        self._neighbours: dict[tuple[int, ...], bool] = {}
        # Maps each state's buffered bytes to its ID, which is a multiple of 256.
        self._states = {b"": 0}
        # Per state: the buffered bytes, then each path's consumed byte count and pending tokens.
        self._paths: dict[int, tuple] = {0: (b"", 0, ())}

    def _add_arc(self, state: int, byte: int) -> tuple[int, Tokens]:
        buffer, *paths = self._paths[state]
        buffer += bytes((byte,))
        active_paths, candidates = [], []
        for start, tokens in zip(paths[::2], paths[1::2], strict=True):
            suffix = buffer[start:]
            if suffix in self._beginnings:
                active_paths.append((start, tokens))
            if suffix in self._ranks:
                candidates.append((*tokens, self._ranks[suffix]))
        # Exactly one candidate is a valid encoding, so the last one does not need checking.
        accepted = next(
            (t for t in candidates[:-1] if self._is_encoding(t[-2:])), candidates[-1]
        )
        common_prefix = accepted
        for _, tokens in active_paths:
            while tokens[: len(common_prefix)] != common_prefix:
                common_prefix = common_prefix[:-1]
        active_paths.append((len(buffer), accepted))

        is_full = len(self._arcs) >= self._max_arcs
        if is_full:
            self._forget()
        arc = self._state_after(buffer, active_paths, common_prefix), common_prefix
        if not is_full:
            self._arcs[state + byte] = arc
        return arc

    def _state_after(
        self, buffer: bytes, active_paths: list[tuple[int, Tokens]], emitted: Tokens
    ) -> int:
        num_consumed = sum([len(self._spellings[token]) for token in emitted])
        buffer = buffer[num_consumed:]
        state = self._states.get(buffer)
        if state is None:
            state = self._states[buffer] = 256 * len(self._states)
            paths = [buffer]
            for start, tokens in active_paths:
                paths += start - num_consumed, tokens[len(emitted) :]
            self._paths[state] = tuple(paths)
        return state

    def _is_encoding(self, tokens: Tokens) -> bool:
        """Return whether rank-ordered BPE merges on one or two tokens' bytes reproduce them."""
        is_valid = self._neighbours.get(tokens)
        if is_valid is None:
            token_bytes = [self._spellings[token] for token in tokens]
            is_valid = self._neighbours[tokens] = (
                self._merged(b"".join(token_bytes)) == token_bytes
            )
        return is_valid

    def _merged(self, data: bytes) -> list[bytes]:
        get_rank = self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [get_rank(data[i : i + 2], math.inf) for i in range(len(data) - 1)]
        while ranks and (min_rank := min(ranks)) < math.inf:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return parts


class IncrementalUtf8Decoder:
    """Decodes a UTF-8 byte stream incrementally, buffering at most one incomplete character.

    Each maximal invalid sequence is replaced with one U+FFFD, as the Unicode standard recommends.
    """

    def __init__(self) -> None:
        self._missing = 0
        self._code = 0
        self._allowed = CONTINUATION_BYTES

    def feed(self, data: bytes) -> str:
        """Consume `data` and return the characters it completes."""
        characters = []
        for byte in data:
            if self._missing and byte in self._allowed:
                self._missing -= 1
                self._code, self._allowed = (
                    self._code << 6 | byte & 0x3F,
                    CONTINUATION_BYTES,
                )
                if not self._missing:
                    characters.append(chr(self._code))
                continue
            characters.append(self.finish())
            if 0xC2 <= byte <= 0xF4:
                self._missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
                self._code = byte & 0x3F >> self._missing
                self._allowed = SECOND_BYTE_RANGES.get(byte, CONTINUATION_BYTES)
            else:
                characters.append(chr(byte) if byte < 0x80 else REPLACEMENT_CHAR)
        return "".join(characters)

    def finish(self) -> str:
        """Flush the decoder, returning U+FFFD if a character is incomplete, else an empty string."""
        bytes_needed, self._missing = self._missing, 0
        return REPLACEMENT_CHAR if bytes_needed else ""
