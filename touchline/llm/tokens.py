"""Byte-level BPE: texts to token ids and back.

Texts are first cut where the split pattern of the vocabulary cuts them::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

No regular expression runs. Code points are mapped to classes by table, and the
pattern is an automaton over classes. Each class is a function from state to
state; composing functions is associative, so all blocks of a text are composed
at once, then joined by a prefix scan, and every position learns its state. The
slices go through a cache of pair merges.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import TypeVar

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import workers_ready

T = TypeVar("T")

# Classes of characters. White space is INNER if more of it or the end follows, else LAST_BLANK (U+0020) or LAST_SPACE.
LETTER, NUMBER, OTHER, INNER, LAST_BLANK, LAST_SPACE, SHORT, LONG, END = range(9)
# States: what the characters so far ended in. An apostrophe's ending takes one or two more letters.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, BLANK, ONE_MORE, TWO_MORE, CLOSED = range(8)
_SHORT_ENDINGS = "stmd"
_LONG_ENDINGS = ("re", "ve", "ll")
_BLOCK = 256
_PIECE = 1 << 20
_NO_RANK = 1 << 60


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """For each class and state: the next state, and whether a slice starts here."""
    to = np.empty((9, 8), np.uint8)
    starts = np.ones((9, 8), bool)
    for kind, inside in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS)):
        to[kind] = inside
        starts[kind, [inside, BLANK]] = False
    to[LETTER, [ONE_MORE, TWO_MORE]] = CLOSED, ONE_MORE
    starts[LETTER, [ONE_MORE, TWO_MORE]] = False
    to[INNER], starts[INNER, IN_SPACE] = IN_SPACE, False
    to[LAST_BLANK], to[LAST_SPACE], to[END] = BLANK, CLOSED, CLOSED
    for kind, more in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):
        to[kind] = more
        to[kind, [IN_OTHERS, BLANK]] = IN_OTHERS
        starts[kind, [IN_OTHERS, BLANK]] = False
    return to.ravel(), starts.ravel()


_TO, _STARTS = _automaton()


@lru_cache(1)
def _classes() -> np.ndarray:
    """LETTER, NUMBER, INNER for white space, or OTHER for each code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    points = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", INNER)):
        for m in regex.finditer(pattern, points):
            table[ord(m[0][0]) : ord(m[0][-1]) + 1] = kind
    return table


def slice_starts(texts: list[str]) -> list[np.ndarray]:
    """For each text, where its slices start, and its length."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    stops = np.cumsum(lengths + 1) - 1
    points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    kinds = _classes()[points]
    kinds[stops] = END
    space = kinds == INNER
    last = np.flatnonzero(space[:-1] & ~space[1:] & (kinds[1:] != END))
    kinds[last] = np.where(points[last] == 0x20, LAST_BLANK, LAST_SPACE)
    for at in np.flatnonzero(points == ord("'")).tolist():
        after = "".join(map(chr, points[at + 1 : at + 3].tolist()))
        if after[:1] and after[0] in _SHORT_ENDINGS:
            kinds[at] = SHORT
        elif after in _LONG_ENDINGS:
            kinds[at] = LONG
    begins = _scan(kinds)
    begins[stops] = True
    cuts = np.flatnonzero(begins)
    firsts = stops - lengths
    at = np.searchsorted(cuts, np.stack((firsts, stops)))
    return [cuts[a : b + 1] - first for a, b, first in zip(*at.tolist(), firsts.tolist())]


def _scan(kinds: np.ndarray) -> np.ndarray:
    """Whether a slice starts at each position, given the classes."""
    blocks = -(-len(kinds) // _BLOCK)
    grid = np.full(blocks * _BLOCK, END, np.uint8)
    grid[: len(kinds)] = kinds
    grid = np.ascontiguousarray(grid.reshape(blocks, _BLOCK).T) << 3
    # Compose the functions of each block, for all eight states it may be entered in.
    whole = np.tile(np.arange(8, dtype=np.uint8), (blocks, 1))
    for row in grid:
        whole = _TO.take(row[:, None] | whole)
    # Compose the blocks: after each step a function spans twice as many.
    span = 1
    while span < blocks:
        whole[span:] = np.take_along_axis(whole[span:], whole[:-span].astype(np.intp), axis=1)
        span *= 2
    state = np.concatenate(([CLOSED], whole[:-1, CLOSED])).astype(np.uint8)
    begins = np.empty(grid.shape, bool)
    for i, row in enumerate(grid):
        at = row | state
        begins[i] = _STARTS.take(at)
        state = _TO.take(at)
    return begins.T.reshape(-1)[: len(kinds)]


def tokens_by_rank(rank_file: bytes) -> list[bytes]:
    """The tokens of a rank file, each at its rank; ranks without a token have none."""
    ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, rank_file.splitlines())}
    return [ranked.get(i, b"") for i in range(max(ranked) + 1)]


class Vocabulary(dict):
    """Token ids of a slice, by slice. Slices not seen lately are merged anew.

    Built from the lines of a rank file: a token in base 64, a space, its rank.
    """

    def __init__(self, rank_file: bytes, max_cached: int = 200_000) -> None:
        super().__init__()
        self.tokens = tokens_by_rank(rank_file)
        self._ranks = {token: rank for rank, token in enumerate(self.tokens) if token}
        self._bytes = [self._ranks[bytes([b])] for b in range(256)]
        # The token that two adjacent tokens make, for all pairs that make one.
        self._joined = {
            self._ranks[token[:i]] << 32 | self._ranks[token[i:]]: rank
            for token, rank in self._ranks.items()
            for i in range(1, len(token))
            if token[:i] in self._ranks and token[i:] in self._ranks
        }
        self._older: dict[str, tuple[int, ...]] = {}
        self._max = max_cached
        self.sizes = np.fromiter(map(len, self.tokens), np.int32, len(self.tokens))

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= self._max:
            self._older = dict(self)
            self.clear()
        if (ids := self._older.get(piece)) is None:
            ids = self.merge(piece.encode())
        self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Join the adjacent pair of lowest rank, leftmost first, until no pair is a token."""
        if (own := self._ranks.get(piece)) is not None:
            return (own,)
        if len(piece) > 400:
            return self._merge_long(piece)
        joined = self._joined.get
        ids = [self._bytes[b] for b in piece]
        pairs = [joined(a << 32 | b, _NO_RANK) for a, b in zip(ids, ids[1:])]
        while pairs and (best := min(pairs)) != _NO_RANK:
            i = pairs.index(best)
            ids[i] = best
            del ids[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = joined(best << 32 | ids[i + 1], _NO_RANK)
            if i:
                pairs[i - 1] = joined(ids[i - 1] << 32 | best, _NO_RANK)
        return tuple(ids)

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same with a heap of pairs, for time near the piece's length."""
        ranks, n = self._ranks, len(piece)
        end = list(range(1, n + 1))  # where the part that starts here ends; 0 once it is joined to another
        before = list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)

        def offer(i: int) -> None:
            if i >= 0 and end[i] < n and (r := ranks.get(piece[i : end[end[i]]])) is not None:
                heapq.heappush(heap, (r, i, end[end[i]]))

        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # a part of this pair has changed since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
            offer(i)
            offer(before[i])
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : end[i]]])
            i = end[i]
        return tuple(ids)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        for text, starts in zip(texts, slice_starts(texts)):
            bounds = starts.tolist()
            slices = [text[a:b] for a, b in zip(bounds, bounds[1:])]
            yield np.fromiter(chain.from_iterable(map(self.__getitem__, slices)), np.int32)


def _pieces(text: str) -> Iterator[str]:
    """A long text in pieces, cut where white space follows something else: a slice always starts there."""
    start, at = 0, _PIECE
    while (at := text.find(" ", at)) > 0:
        if text[at - 1].isspace():
            at += 1
            continue
        yield text[start:at]
        start, at = at, at + _PIECE
    yield text[start:]


def _encoded(texts: Iterator[str], vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """Token ids text by text; many short texts share one scan, and a very long one takes several."""
    held: list[str] = []
    size = 0
    for text in texts:
        if len(text) > 2 * _PIECE:
            yield from vocabulary.encode(held)
            held, size = [], 0
            yield np.concatenate([ids for piece in _pieces(text) for ids in vocabulary.encode([piece])])
            continue
        held.append(text)
        size += len(text)
        if size > _PIECE:
            yield from vocabulary.encode(held)
            held, size = [], 0
    if held:
        yield from vocabulary.encode(held)


def _joined_tokens(ids: np.ndarray, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids.tolist()))


class ByteBpe:
    """Columns that encode and decode by the ranks in ``rank_path``.

    The file is read on the Spark driver and broadcast; a vocabulary has some
    ten thousand short tokens. Token lists are several times as large as their
    texts, so the session is set to send Python at most 1,000 rows at a time.
    """

    def __init__(self, spark: SparkSession, rank_path: str) -> None:
        workers_ready(spark)
        batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
        spark.conf.set(batch, min(1_000, max(int(spark.conf.get(batch)), 1)))
        with open(rank_path, "rb") as f:
            self._file = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column, *, decoded: bool = False) -> Column:
        """struct<ids, ends>: a text's tokens, and the byte of its UTF-8 form at which each ends.

        Null counts as empty and has no tokens. Special tokens are ordinary text.
        With ``decoded`` a third field has the bytes that the tokens stand for, for
        checking a round trip without sending the ids to Python again.
        """
        shared = self._file
        kind = "ids array<int>, ends array<int>" + ", decoded binary" * decoded

        @F.arrow_udf(kind)
        def encoded(texts: pa.Array) -> pa.Array:
            vocabulary = _loaded(shared, Vocabulary)
            ids, ends, offsets, back = array("i"), array("i"), array("i", [0]), []
            for own in _encoded((t.as_py() or "" for t in texts), vocabulary):
                ids.frombytes(own.tobytes())
                ends.frombytes(np.cumsum(vocabulary.sizes[own], dtype=np.int32).tobytes())
                offsets.append(len(ids))
                if decoded:
                    back.append(_joined_tokens(own, vocabulary.tokens))
            ids, ends, offsets = (pa.Array.from_buffers(pa.int32(), len(x), [None, pa.py_buffer(x)]) for x in (ids, ends, offsets))
            fields = {"ids": pa.ListArray.from_arrays(offsets, ids), "ends": pa.ListArray.from_arrays(offsets, ends)}
            if decoded:
                fields["decoded"] = pa.array(back, pa.binary())
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for."""
        shared = self._file

        @F.arrow_udf("binary")
        def decoded(lists: pa.Array) -> pa.Array:
            tokens = _loaded(shared, tokens_by_rank)
            return pa.array([_joined_tokens(x.values.to_numpy(), tokens) if x.is_valid else b"" for x in lists], pa.binary())

        return decoded(ids)


_LOADED: dict = {}


def _loaded(shared: Broadcast, make: Callable[[bytes], T]) -> T:
    """What ``make`` makes of the rank file, kept by the worker from batch to batch."""
    key = make, hash(shared.value)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = make(shared.value)
    return _LOADED[key]
