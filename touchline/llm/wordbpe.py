"""Word-level BPE: texts to token ids and back.

White space parts a text into runs, and no token crosses it, so runs are encoded
on their own and remembered. A run can still be very long: a line of a language
written without spaces, encoded bytes, a wall of symbols. Such a run is cut into
halves, and those again, until the pieces are short. All pieces are encoded as
one batch. Then neighbours are joined, two at a time: a window around the cut is
encoded again, and grows until it has a token in common with the piece on either
side. From there on the pieces are what the whole run gives.

That a common token is enough: a sequence of tokens is the encoding of a text
exactly if each two neighbours are the encoding of theirs, and every two
neighbours of the joined sequence come from one encoding.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.common import text_groups, workers_ready

# Unicode's white space.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUN = re.compile(f"[{WHITE}]*([^{WHITE}]+)")


class WordVocabulary(dict):
    """Token ids of a run, packed as little-endian 32-bit integers, by run.

    ``tokenizer_file`` is the JSON of a tokenizer that drops white space. Runs of
    more than ``longest`` characters are encoded in halves; ``window`` is the
    width, each way, at which a join starts.
    """

    def __init__(self, tokenizer_file: str, *, longest: int = 256, window: int = 16, max_cached: int = 400_000) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_file)
        self._longest, self._window, self._max = longest, window, max_cached
        self._special = {token.content: i for i, token in self._tokenizer.get_added_tokens_decoder().items()}
        self._parts = re.compile(f"({'|'.join(map(re.escape, self._special))})")
        size = self._tokenizer.get_vocab_size()
        self._tokens = [self._tokenizer.id_to_token(i) or "" for i in range(size)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed token ids of each text."""
        parted = [_RUN.findall(text) for text in texts]
        if len(self) > self._max:
            self.clear()
        new = {run for runs in parted for run in runs}.difference(self)
        plain = [run for run in new if len(run) <= self._longest and not self._parts.search(run)]
        self.update(zip(plain, self._batch(plain)))
        for run in new.difference(plain):
            self[run] = b"".join(map(self._long, filter(None, self._parts.split(run))))
        return [b"".join(map(self.__getitem__, runs)) for runs in parted]

    def decode(self, packed: bytes) -> str:
        """The text that token ids stand for."""
        return " ".join(map(self._tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def _batch(self, runs: list[str]) -> Iterator[bytes]:
        """Short runs go as one text, parted by a special token that none of them contains."""
        mark, mark_id = next(iter(self._special.items()))
        coded = self._tokenizer.encode_batch_fast([mark.join(runs)], add_special_tokens=False)[0]
        ids = np.array(coded.ids, "<u4")
        marks = np.flatnonzero(ids == mark_id)
        for start, stop in pairwise([-1, *marks.tolist(), len(ids)]):
            yield ids[start + 1 : stop].tobytes()

    def _long(self, part: str) -> bytes:
        """A special token, or what stands between two of them."""
        ids = [self._special[part]] if part in self._special else self.joined(part)[:, 2]
        return np.asarray(ids, "<u4").tobytes()

    def _spans(self, run: str, bounds: list[tuple[int, int]]) -> list[np.ndarray]:
        """For each part of a run its tokens as rows of start, stop and id."""
        coded = self._tokenizer.encode_batch([run[a:b] for a, b in bounds], add_special_tokens=False)
        rows = []
        for (start, _), own in zip(bounds, coded):
            tokens = np.empty((len(own.ids), 3), np.int64)
            tokens[:, :2] = np.array(own.offsets, np.int64).reshape(-1, 2) + start
            tokens[:, 2] = own.ids
            rows.append(tokens)
        return rows

    def joined(self, run: str) -> np.ndarray:
        """The tokens of a long run, as rows of start, stop and id, from those of its halves."""
        count = 1
        while len(run) > count * self._longest:
            count *= 2
        cuts = sorted({_starter(run, i * len(run) // count) for i in range(count)} | {0, len(run)})
        parts = self._spans(run, list(pairwise(cuts)))
        while len(parts) > 1:
            pairs = list(zip(parts[::2], parts[1::2]))
            joints = self._join(run, pairs, cuts[1:-1:2], list(zip(cuts[::2], cuts[2::2])))
            parts = joints + parts[2 * len(pairs) :]
            cuts = cuts[::2] + [cuts[-1]] * (len(cuts) % 2 == 0)
        return parts[0]

    def _join(self, run: str, pairs: list, middles: list[int], outer: list[tuple[int, int]]) -> list[np.ndarray]:
        """Each pair of neighbours as one; windows that find no common token on a side are doubled."""
        done: list = [None] * len(pairs)
        width, open_ = self._window, list(range(len(pairs)))
        while open_:
            bounds = []
            for i in open_:
                start, stop = middles[i] - width, middles[i] + width
                bounds.append(
                    (
                        _starter(run, start) if start > outer[i][0] else outer[i][0],
                        _starter(run, stop) if stop < outer[i][1] else outer[i][1],
                    )
                )
            for i, (start, stop), window in zip(open_, bounds, self._spans(run, bounds)):
                left, right = pairs[i]
                before = (0, 0) if start == outer[i][0] else _common(left, window, start, middles[i])
                after = (len(right), len(window)) if stop == outer[i][1] else _common(right, window, middles[i], stop)
                if before and after:
                    done[i] = np.concatenate((left[: before[0]], window[before[1] : after[1]], right[after[0] :]))
            open_ = [i for i in open_ if done[i] is None]
            width *= 2
        return done


def _starter(run: str, at: int) -> int:
    """The next place from ``at`` on where no character combines with the one before."""
    while at < len(run) and (unicodedata.category(run[at])[0] == "M" or "\u1160" <= run[at] <= "\u11ff"):
        at += 1
    return at


def _common(part: np.ndarray, window: np.ndarray, start: int, stop: int) -> tuple[int, int] | None:
    """Places in both of a token that they share between ``start`` and ``stop``; None if they share none.

    Only tokens that end a character count: the bytes of one character have the same place.
    """

    def ends(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, last = np.searchsorted(tokens[:, 0], (start, stop))
        after = np.append(tokens[first + 1 : last + 1, 0], stop)[: last - first]
        at = np.flatnonzero((tokens[first:last, 1] <= after) & (tokens[first:last, 1] <= stop)) + first
        return tokens[at, 1] << 32 | tokens[at, 2], at

    (mine, places), (theirs, others) = ends(part), ends(window)
    _, i, j = np.intersect1d(mine, theirs, assume_unique=True, return_indices=True)
    return (int(places[i[0]]), int(others[j[0]])) if len(i) else None


class WordBpe:
    """Columns that encode and decode by a tokenizer's JSON file.

    The file is read on the Spark driver and broadcast; a vocabulary has some ten
    thousand short tokens.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, **options: int) -> None:
        workers_ready(spark)
        with open(tokenizer_path, encoding="utf-8") as f:
            self._shared = spark.sparkContext.broadcast((f.read(), options))

    def encode(self, text: Column) -> Column:
        """A text's token ids as little-endian 32-bit integers, the form in which token files are stored.

        Null counts as empty and has no tokens. The strings of special tokens stand for these tokens.
        """
        shared = self._shared

        @F.arrow_udf("binary")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _loaded(shared.value)
            for texts in text_groups(batches):
                yield pa.array(vocabulary.encode(texts), pa.binary())

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        """The text that packed token ids stand for: tokens with their marks of word ends, parted by spaces."""
        shared = self._shared

        @F.arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _loaded(shared.value)
            for batch in batches:
                for i in range(0, len(batch), 100):
                    yield pa.array([vocabulary.decode(x.as_py() or b"") for x in batch[i : i + 100]], pa.string())

        return decoded(ids)


_LOADED: dict = {}


def _loaded(made_from: tuple[str, dict]) -> WordVocabulary:
    """The vocabulary, kept by the worker from batch to batch."""
    key = hash(made_from[0]), *made_from[1].items()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordVocabulary(made_from[0], **made_from[1])
    return _LOADED[key]
