"""A byte-level BPE tokenizer compiled into a deterministic transducer from characters to token counts.

The transducer is the product of two automata. The first matches the pre-tokenizer pattern and the added tokens,
buffering the few characters that need lookahead. The second applies the merges within a piece (a pre-token). It relies
on a property of BPE: a token sequence is the encoding of its bytes if and only if every adjacent pair of tokens is
valid (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA").

The state space is finite but too large to enumerate, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections import defaultdict
from functools import cache
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from custlake.llm.encoding import is_plain_byte_level

# Terminates a text and resets to the start state. It is a lone surrogate, so it cannot occur in valid UTF-8.
END_MARKER = "\ud800"
# Suffixes that the pre-tokenizer splits into separate pieces.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Character classes of the pre-tokenizer pattern, each represented by one of its members.
LETTER, DIGIT, SIGN, SPACE = "a", "1", "!", "\n"

_SYMBOL_BITS = 21
_SLOT_BITS = 22


class PieceState(NamedTuple):
    """The state needed to continue encoding a piece.

    ``last`` is the final token if the piece ends here. ``unfinished`` has one entry per partial token match: the
    prefix read so far, the set of candidate tokens, and the number of preceding tokens relative to the current count.
    Each set is a bitmask with one bit per token that starts with the prefix.
    """

    last: bytes = b""
    unfinished: tuple[tuple[bytes, int, int], ...] = ()


class State(NamedTuple):
    """The lookahead buffer, the character class that extends the current piece, and that piece's state."""

    held: str = ""
    run: str = ""
    piece: PieceState = PieceState()


class MergeAutomaton:
    """Consumes a piece byte by byte and reports the change in its token count, which can be negative."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self._made_by: dict[bytes, tuple[float, bytes]] = {
            bytes([byte]): (-1, b"") for byte in range(256)
        }
        self._merges_of: dict[bytes, dict[int, list[tuple[int, bytes]]]] = defaultdict(
            dict
        )
        for rank, (left, right) in enumerate(merges):
            if (
                left not in self._made_by
                or right not in self._made_by
                or left + right in self._made_by
            ):
                raise ValueError(
                    "every token must come from a single merge of two earlier tokens"
                )
            self._made_by[left + right] = rank, right
            self._merges_of[left].setdefault(right[0], []).append((rank, right))
        self._tokens = sorted(self._made_by)
        self._broken_by = cache(self._broken_by)

    def read(self, piece: PieceState, data: bytes) -> tuple[PieceState, int]:
        total_delta = 0
        for byte in data:
            piece, delta = self._step(piece, bytes([byte]))
            total_delta += delta
        return piece, total_delta

    def _step(self, piece: PieceState, byte: bytes) -> tuple[PieceState, int]:
        candidates = [(byte, self._followers(piece.last, byte), 0)]
        for prefix, mask, offset in piece.unfinished:
            extended = prefix + byte
            candidates.append(
                (
                    extended,
                    mask >> self._bit(extended, prefix) & self._all(extended),
                    offset,
                )
            )
        unfinished = []
        for prefix, mask, offset in candidates:
            # The encoding is unique, so exactly one candidate is a complete token.
            if mask & 1 and prefix in self._made_by:
                last_token, delta, mask = prefix, offset + 1, mask - 1
            if mask:
                unfinished.append((prefix, mask, offset))
        return (
            PieceState(
                last_token,
                tuple(
                    (prefix, mask, offset - delta)
                    for prefix, mask, offset in unfinished
                ),
            ),
            delta,
        )

    def _followers(self, token: bytes, byte: bytes) -> int:
        """Return the bitmask of tokens that start with ``byte`` and can follow ``token``.

        A pair is valid if no merge across the token boundary would take priority.
        """
        allowed, parent_rank = self._all(byte), math.inf
        while token:
            for rank, right in self._merges_of.get(token, {}).get(byte[0], ()):
                if rank < parent_rank:
                    allowed &= ~self._broken_by(right, rank)
            parent_rank, token = self._made_by[token]
        return allowed

    def _broken_by(self, prefix: bytes, rank: int) -> int:
        """Return the bitmask of tokens whose first subtoken is still ``prefix`` when merge ``rank`` consumes it."""
        mask = 1 << self._bit(prefix, prefix[:1])
        for merges in self._merges_of.get(prefix, {}).values():
            for merge_rank, right in merges:
                if merge_rank >= rank:
                    mask |= self._broken_by(prefix + right, 0)
        return mask

    def _bit(self, token: bytes, prefix: bytes) -> int:
        return bisect_left(self._tokens, token) - bisect_left(self._tokens, prefix)

    def _all(self, prefix: bytes) -> int:
        return (1 << self._bit(prefix + b"\xff", prefix)) - 1


class Transducer:
    """Counts tokens using integer state IDs and a hash table of compiled transitions and their token counts."""

    def __init__(self, vocabulary: str):
        config = json.loads(vocabulary)
        model = config["model"]
        if (
            not is_plain_byte_level(config)
            or model["type"] != "BPE"
            or model.get("ignore_merges")
        ):
            raise ValueError("only a plain byte-level BPE tokenizer can be compiled")
        self._merges = MergeAutomaton(_decode_merges(model["merges"]))
        self._literals = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._keys = np.zeros(1 << _SLOT_BITS, np.int64)
        self._targets = np.zeros(1 << _SLOT_BITS, np.int32)
        self._counts = np.zeros(1 << _SLOT_BITS, np.int16)
        self.forget()

    def forget(self) -> None:
        """Clear all compiled states and transitions. The start state keeps ID 0."""
        self.states, self._numbers = [State()], {State(): 0}
        self._clear_table()

    def number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
        return state_id

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all rows of code points in lockstep, each from its own state. Return final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            slots = self._slots(states.astype(np.int64) << _SYMBOL_BITS | symbols)
            states = self._targets[slots]
            counts += self._counts[slots]
        return states, counts

    def _clear_table(self) -> None:
        self._keys[:], self._used = -1, 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up transition slots by linear probing, compiling any missing transitions."""
        if 2 * self._used > len(self._keys):
            self._clear_table()
        slots = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> (64 - _SLOT_BITS)
        ).view(np.int64)
        pending = np.flatnonzero(self._keys[slots] != keys)
        while len(pending):
            missing = pending[self._keys[slots[pending]] < 0]
            for slot, key in dict(
                zip(slots[missing].tolist(), keys[missing].tolist())
            ).items():
                state_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
                target, count = self._transition(self.states[state_id], chr(symbol))
                self._keys[slot], self._targets[slot], self._counts[slot] = (
                    key,
                    self.number(target),
                    count,
                )
                self._used += 1
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return slots

    def _transition(self, state: State, character: str) -> tuple[State, int]:
        buffer, run_class, piece = state
        buffer, emitted = buffer + character, 0
        while buffer and not _is_proper_prefix(buffer, self._literals):
            consumed = buffer[0]
            char_class = _classify_character(buffer[0])
            if literal := _match_literal(buffer, (*self._literals, END_MARKER)):
                buffer = buffer[len(literal) :]
                run_class = ""
                piece = PieceState()
                emitted = emitted + (literal != END_MARKER)
                continue
            if char_class != run_class:
                run_class, piece = "", PieceState()
            if char_class == SPACE:
                rest = buffer[1:]
                if not rest or _is_proper_prefix(rest, self._literals):
                    break
                run_class = SPACE
                # Split off the last whitespace character before non-whitespace; a plain space prefixes the next piece.
                if (
                    not _match_literal(rest, (*self._literals, END_MARKER))
                    and _classify_character(rest[0]) != SPACE
                ):
                    run_class = _classify_character(rest[0]) if consumed == " " else ""
                    piece = PieceState()
            elif not run_class:
                if _is_proper_prefix(buffer, CONTRACTIONS):
                    break
                contraction = _match_literal(buffer, CONTRACTIONS)
                consumed, run_class = (
                    (contraction, "") if contraction else (consumed, char_class)
                )
            piece, delta = self._merges.read(piece, consumed.encode())
            buffer = buffer[len(consumed) :]
            emitted = emitted + delta
        return State(buffer, run_class, piece), emitted


def _match_literal(text: str, literals: tuple[str, ...]) -> str:
    return next(filter(text.startswith, literals), "")


def _is_proper_prefix(text: str, literals: tuple[str, ...] | list[str]) -> bool:
    return any(literal.startswith(text) and literal != text for literal in literals)


@cache
def _classify_character(character: str) -> str:
    """Classify a character using the pre-tokenizer itself, so that both use the same Unicode version."""
    if character == END_MARKER:
        return END_MARKER
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            member
            for member in (LETTER, DIGIT, SIGN)
            if len(pre_tokenize(member + character)) == 1
        ),
        SPACE,
    )


def _decode_merges(merges: list) -> list[tuple[bytes, bytes]]:
    """Decode merges into byte pairs. Tokenizer files map visible bytes to Latin-1 and the rest to U+0100 onwards."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    table = dict(enumerate(remapped_bytes, start=256))
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    return [
        tuple(part.translate(table).encode("latin-1") for part in pair)
        for pair in pairs
    ]
