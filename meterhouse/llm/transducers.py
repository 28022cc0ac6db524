"""Finite-state transducers for byte-level BPE: encoding bytes to tokens and decoding tokens to text."""

from base64 import b64decode
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np

CACHED_STATES = 80_000
_CACHE_SIZE = 2**15

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_CONTINUATION_BYTES = range(0x80, 0xC0)
# UTF-8 restricts the second byte after these lead bytes to reject overlong encodings, surrogates and overflow.
_SECOND_BYTES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file with one base64-encoded token and its rank per line. The rank is also the token id."""
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, content.splitlines()))
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


class _State(dict):
    """A state holding the bytes read but not yet emitted, and cached transitions: byte -> (emitted ids, next state)."""

    __slots__ = ("pending", "final_ids")


class BpeTransducer:
    """A deterministic, single-pass transducer that produces the same ids as rank-ordered BPE merging.

    A token sequence is the encoding of its bytes if and only if no merge would join two adjacent tokens. This defines
    a nondeterministic automaton over the possible starts of the current token. It is determinized lazily by subset
    construction, with each state identified by its pending bytes alone. A token is emitted once all active paths
    agree on it, so the lookahead depends on the merges rather than the input length.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._sorted_tokens = sorted(ranks)
        self._merges = lru_cache(None)(self._compile_merges)
        self._tokens = lru_cache(_CACHE_SIZE)(self._tokenise)
        self._can_grow = lru_cache(_CACHE_SIZE)(self._has_continuation)
        self._states: dict[bytes, _State] = {}
        self._start = self._state(b"")

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids for one pre-tokenized piece of text."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, state = [], self._start
        for byte in piece:
            emitted, state = state.get(byte) or self._build_move(state, byte)
            ids += emitted
        ids += state.final_ids
        return ids

    def longest_lookahead(self) -> int:
        """Return the maximum number of pending bytes in any cached state."""
        return max(map(len, self._states))

    def _build_move(self, state: _State, byte: int) -> tuple[tuple[int, ...], _State]:
        if len(self._states) > CACHED_STATES:
            for cached_state in self._states.values():
                cached_state.clear()
            self._states = {b"": self._start}
        pending = state.pending + bytes([byte])
        emitted = self._tokens(pending)
        for start in range(len(pending)):
            prefix = self._tokens(pending[:start])
            if prefix[: len(emitted)] != emitted and self._can_grow(
                prefix[-1] if prefix else b"", pending[start:]
            ):
                while prefix[: len(emitted)] != emitted:
                    emitted = emitted[:-1]
        state[byte] = self._ids(emitted), self._state(pending[sum(map(len, emitted)) :])
        return state[byte]

    def _state(self, pending: bytes) -> _State:
        if pending not in self._states:
            state = self._states[pending] = _State()
            state.pending, state.final_ids = pending, self._ids(self._tokens(pending))
        return self._states[pending]

    def _ids(self, tokens: Sequence[bytes]) -> tuple[int, ...]:
        return tuple(map(self._ranks.get, tokens))

    def _tokenise(self, pending: bytes) -> tuple[bytes, ...]:
        """Tokenize the bytes by finding the unique last token that does not merge with the tokens before it."""
        for start in range(len(pending)):
            last_token = pending[start:]
            if last_token in self._ranks and self._merges(last_token):
                prefix = self._tokens(pending[:start])
                if not prefix or self._stay_apart(prefix[-1], last_token):
                    return *prefix, last_token
        return ()

    def _has_continuation(self, previous_token: bytes, begun: bytes) -> bool:
        """Return whether a longer token with the prefix ``begun`` can follow ``previous_token``."""
        for index in range(
            bisect_right(self._sorted_tokens, begun), len(self._sorted_tokens)
        ):
            token = self._sorted_tokens[index]
            if not token.startswith(begun):
                break
            if self._merges(token) and (
                not previous_token or self._stay_apart(previous_token, token)
            ):
                return True
        return False

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Replay both tokens' merges in rank order and check that no merge across their boundary takes priority."""
        left_merges = iter(self._merges(left))
        right_merges = iter(self._merges(right))
        (left_rank, _, left_edge), (right_rank, right_edge, _) = next(
            left_merges
        ), next(right_merges)
        while True:
            boundary_rank = self._ranks.get(left_edge + right_edge, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            if left_rank <= right_rank:
                left_rank, _, left_edge = next(left_merges)
            else:
                right_rank, right_edge, _ = next(right_merges)

    def _compile_merges(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """Return the merges that build a token, or an empty list if the token is unreachable.

        Each entry holds the merge's rank and the token's first and last parts before that merge.
        """
        parts = [bytes([byte]) for byte in token]
        merges = []
        while len(parts) > 1:
            rank, index = min(
                (self._ranks.get(a + b, inf), index)
                for index, (a, b) in enumerate(pairwise(parts))
            )
            if rank == inf:
                return []
            merges.append((rank, parts[0], parts[-1]))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*merges, (inf, token, token)]


@lru_cache(_CACHE_SIZE)
def utf8_step(begun: bytes, chunk: bytes) -> tuple[str, bytes]:
    """Incrementally decode a chunk of UTF-8 and return the decoded text and the new decoder state.

    The state, ``begun``, holds the bytes of an incomplete character. Each maximal subpart of an ill-formed sequence
    becomes one replacement character, as the Unicode standard recommends.
    """
    text = ""
    for byte in chunk:
        allowed = (
            _SECOND_BYTES.get(begun[0], _CONTINUATION_BYTES)
            if len(begun) == 1
            else _CONTINUATION_BYTES
        )
        if begun and byte not in allowed:
            text, begun = text + REPLACEMENT_CHAR, b""
        if not begun and byte >= 0x80 and not 0xC2 <= byte <= 0xF4:
            text += REPLACEMENT_CHAR
            continue
        begun += bytes([byte])
        if len(begun) == 1 + (begun[0] >= 0xC0) + (begun[0] >= 0xE0) + (
            begun[0] >= 0xF0
        ):
            text, begun = text + begun.decode(), b""
    return text, begun


class StreamDecoder:
    """An incremental decoder from token ids to text that buffers only the bytes of an incomplete character.

    Out-of-vocabulary ids decode to a replacement character.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._unknown = max(ranks.values()) + 1
        self._bytes = [REPLACEMENT_CHAR.encode()] * (self._unknown + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        # Most tokens are valid UTF-8 on their own, so their text can be precomputed.
        self._texts = np.array(
            [token.decode(errors="replace") for token in self._bytes], object
        )
        self._is_partial = np.array(
            [text.encode() != token for text, token in zip(self._texts, self._bytes)]
        )

    def feed(self, ids: Sequence[int], begun: bytes = b"") -> tuple[str, bytes]:
        """Decode the next ids and return the completed text and the state to pass to the next call."""
        ids = np.asarray(ids, np.int64)
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        texts, index = self._texts[ids].tolist(), 0
        for partial_index in [0, *np.flatnonzero(self._is_partial[ids]).tolist()]:
            index = max(index, partial_index)
            while index < len(ids) and (begun or index == partial_index):
                texts[index], begun = utf8_step(begun, self._bytes[ids[index]])
                index += 1
        return "".join(texts), begun

    def decode(self, ids: Sequence[int], begun: bytes = b"") -> str:
        """Decode the final ids of a stream. A trailing incomplete character becomes a replacement character."""
        text, begun = self.feed(ids, begun)
        return text + REPLACEMENT_CHAR if begun else text
