"""Byte-pair encoding of a single text using dynamic programming over byte prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes. Each prefix therefore has exactly one valid last token: the token that is a suffix
of it and is compatible with the last token of the preceding bytes. A table of these last tokens
gives the encoding of every prefix, and stays valid when more bytes are appended.
"""

import sys
from array import array
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate, pairwise

import regex

from offerloom.llm.vocabulary import SPLIT_PATTERN

CACHE_MAX_ENTRIES = 300_000
CACHE_PIECE_BYTES = 64
CACHE_TAIL_BYTES = 5
ID_BYTES = 4
# A non-whitespace character followed by a space is always a piece boundary.
PIECE_BOUNDARY_PATTERN = r"(?<=\S) "

MergePairs = dict[bytes, tuple[bytes, bytes]]


def _is_compatible_pair(
    ranks: dict[bytes, int],
    merges: MergePairs,
    left: bytes,
    right: bytes,
    limit: int = sys.maxsize,
) -> bool:
    """Return whether no merge with a rank below ``limit`` crosses the boundary between two tokens.

    Undoes the tokens' own merges from latest to earliest. At each step, the two parts adjacent to
    the boundary must not have been eligible to merge earlier. Rank ties go to the leftmost merge.
    """
    while ranks.get(left + right, limit) >= limit:
        if len(left) > 1 and (len(right) == 1 or ranks[left] > ranks[right]):
            limit, left = ranks[left], merges[left][1]
        elif len(right) > 1:
            limit, right = ranks[right] + 1, merges[right][0]
        else:
            return True
    return False


def build_merge_pairs(ranks: dict[bytes, int]) -> MergePairs:
    """The two earlier tokens from which each token of several bytes is merged."""
    known_tokens = {bytes([byte]) for byte in range(256)}
    if not known_tokens <= ranks.keys():
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    merges = {}
    for token in sorted((token for token in ranks if len(token) > 1), key=ranks.get):
        for split_pos in range(1, len(token)):
            left, right = token[:split_pos], token[split_pos:]
            if (
                left in known_tokens
                and right in known_tokens
                and _is_compatible_pair(ranks, merges, left, right, ranks[token])
            ):
                merges[token] = left, right
                known_tokens.add(token)
                break
        else:
            raise ValueError(
                f"token {ranks[token]} isn't the merge of two earlier tokens"
            )
    return merges


class _BoundedCache(dict):
    """Memoization cache that stores only short keys and is cleared when full."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key: str | bytes):
        value = self.function(key)
        if len(key) <= CACHE_PIECE_BYTES:
            if len(self) >= CACHE_MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value


class PrefixEncoder:
    """BPE encoder scoped to a single task.

    Short pieces share a lazily populated prefix cache. Each entry holds the prefix's packed token
    ids, so it ends with the prefix's last token. Each long piece gets its own last-token table.
    """

    def __init__(
        self, ranks: dict[bytes, int], merges: MergePairs, substitutions: dict[int, str]
    ):
        self._stand_ins = substitutions
        self._disputed = frozenset(map(chr, substitutions))
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._endings = dict.fromkeys(
            token[start:] for token in ranks for start in range(1, len(token))
        )
        self._endings |= {
            token: (len(token), array("i", [rank]).tobytes())
            for token, rank in ranks.items()
        }
        self._split = partial(regex.compile(SPLIT_PATTERN).findall, concurrent=False)
        self._can_follow = _BoundedCache(
            lambda pair: _is_compatible_pair(
                ranks, merges, *map(self._tokens.get, array("i", pair))
            )
        )
        # If a text's tail is not a suffix of any token, the tail alone determines all candidate last tokens.
        self._by_tail = _BoundedCache(
            lambda tail: (
                None if tail in self._endings else self._ending_tokens(tail, len(tail))
            )
        )
        self._by_prefix = _BoundedCache(self._prefix_ids)
        self._ids_of = _BoundedCache(self._piece_ids)

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or self._disputed.isdisjoint(text):
            return self._split(text)
        offsets = accumulate(
            map(len, self._split(text.translate(self._stand_ins))), initial=0
        )
        return [text[start:end] for start, end in pairwise(offsets)]

    def _ending_tokens(self, piece: bytes, end: int) -> tuple[tuple[int, bytes], ...]:
        """Return the length and packed id of each token that is a suffix of ``piece[:end]``, longest first."""
        matches = []
        for start in range(end - 1, -1, -1):
            token = self._endings.get(piece[start:end], False)
            if token:
                matches.append(token)
            elif token is False:
                break
        return tuple(reversed(matches))

    def _prefix_ids(self, prefix: bytes) -> bytes:
        for length, token in self._by_tail[
            prefix[-CACHE_TAIL_BYTES:]
        ] or self._ending_tokens(prefix, len(prefix)):
            if length == len(prefix):
                return token
            preceding_ids = self._by_prefix[prefix[:-length]]
            if self._can_follow[preceding_ids[-ID_BYTES:] + token]:
                return preceding_ids + token
        raise AssertionError("every prefix has a valid last token")

    def _piece_table(self, piece: bytes, known_entries: Sequence[int] = ()) -> array:
        table = array("i", known_entries)
        for end in range(len(table) + 1, len(piece) + 1):
            for length, token in self._ending_tokens(piece, end):
                if (
                    length == end
                    or self._can_follow[
                        table[end - length - 1 : end - length].tobytes() + token
                    ]
                ):
                    table.frombytes(token)
                    break
        return table

    def _piece_ids(self, text: str) -> bytes:
        piece = text.encode()
        return (
            self._prefix_ids(piece)
            if len(piece) <= CACHE_PIECE_BYTES
            else self.ids_from(self._piece_table(piece))
        )

    def close(self) -> None:
        """Release the caches immediately. They form reference cycles with the encoder and would otherwise outlive the task."""
        vars(self).clear()

    def encode(self, text: str) -> bytes:
        """Encode a text into token ids, packed as 32-bit integers."""
        return b"".join(map(self._ids_of.__getitem__, self._pieces(text)))

    def table(self, text: str) -> list[int]:
        """Build the last-token table: for each byte, the last token id of its piece encoded up to that byte."""
        return [
            token_id
            for piece in self._pieces(text)
            for token_id in self._piece_table(piece.encode())
        ]

    def ids_from(self, table: Sequence[int]) -> bytes:
        """Recover the packed token ids by backtracking from the end of a last-token table."""
        ids, end = array("i"), len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self._tokens[table[end - 1]])
        ids.reverse()
        return ids.tobytes()

    def edit(
        self, text: str, table: list[int], start: int, end: int, replacement: str
    ) -> tuple[str, list[int]]:
        """Replace ``text[start:end]`` and recompute the table only from the edit to the next guaranteed piece boundary."""
        prev_boundary = regex.search(
            PIECE_BOUNDARY_PATTERN, text, flags=regex.REVERSE, endpos=start
        )
        next_boundary = regex.search(PIECE_BOUNDARY_PATTERN, text, pos=end + 1)
        left = prev_boundary.start() if prev_boundary else 0
        right = next_boundary.start() if next_boundary else len(text)
        offset = len(text[:left].encode())
        edit_offset = len(text[:start].encode())
        updated_table = table[:offset]
        reusable_entries = {}
        for piece in map(str.encode, self._pieces(text[left:right])):
            reusable_entries[offset] = table[
                offset : min(offset + len(piece), edit_offset)
            ]
            offset += len(piece)
        for piece in map(
            str.encode, self._pieces(text[left:start] + replacement + text[end:right])
        ):
            updated_table += self._piece_table(
                piece, reusable_entries.get(len(updated_table), [])[: len(piece)]
            )
        return text[:start] + replacement + text[end:], updated_table + table[offset:]
