"""How the tokens of two vocabularies lie over each other.

A text is encoded by a byte-level BPE (A) and by a sentence-piece model (B), both
over the text with one space before it. Where tokens of both end at the same byte,
the text is cut into groups, and within a group each token of A is linked to the
tokens of B whose bytes it shares.

Neither vocabulary has a token across the start of a word, so texts are aligned
word by word, and a word seen before is not encoded again. Links are stored with
their documents: one pass over them counts each kind of link in all documents, the
next adds these counts up for each document.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import stored, text_groups, workers_ready
from touchline.llm.wordbpe import WHITE

# Where the byte-level vocabulary cuts a text before it joins bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A word with the white space before it. A new one starts at a space or line end after other characters.
_INNER = WHITE.replace(" ", "", 1).replace("\t-\r", "\t\v-\r")
_WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+(?:[{_INNER}][{WHITE}]*[^{WHITE}]*)*|[{WHITE}]+$")
_SPACE = "\u2581"
# A pair is frequent if it has more than one in so many links, so there are fewer frequent pairs than this.
COMMON_PAIRS = 1 << 18


class Aligned(NamedTuple):
    """A word in both vocabularies, packed so that a text's words need only be joined.

    ``counts`` has the numbers of A tokens, B tokens and groups, ``links`` each
    link's A id << 32 | B id, both as 64-bit integers.
    """

    counts: bytes
    groups: str
    links: bytes


_NOTHING = Aligned(bytes(24), "", b"")


class Aligner(dict):
    """``Aligned`` by word, but for words that B does not give back as they are."""

    def __init__(self, rank_file: bytes, model_file: bytes, max_cached: int = 300_000) -> None:
        super().__init__()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._a_sizes[list(ranks.values())] = list(map(len, ranks))
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(_SPACE in piece.lstrip(_SPACE) or "\n" in piece for piece in pieces):
            raise ValueError("a piece goes on after the start of a word; texts can't be aligned by word")
        self._b_bytes = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace(_SPACE, " ").encode() for i, piece in enumerate(pieces)
        ]
        self._b_sizes = np.array(list(map(len, self._b_bytes)))
        # Each id as it is listed: before another of its group, or as the last one of A, of the group, of the word.
        self._listed = [f"{i}{after}" for i in range(len(self._a_sizes)) for after in ",|"]
        self._b_listed_from = len(self._listed)
        self._listed += [f"{i}{after}" for i in range(len(pieces)) for after in ",;\n"]
        self._max = max_cached

    def words(self, texts: list[str]) -> list[list[str]]:
        """The words of each text, white space before them included; none if B changes one of them.

        Each word can be looked up until the next call.
        """
        parted = [_WORD.findall(" " + text) if text else [] for text in texts]
        if len(self) > self._max:
            self.clear()
        new = list(set().union(*parted).difference(self))
        # B puts a space before each text. It stands for the word's own, or is taken away again before a line end.
        pieces = self._b.encode([word.removeprefix(" ") for word in new], num_threads=1)
        changed, kept = set(), []
        for word, a, b in zip(new, map(self._a.encode_ordinary, new), pieces):
            b = b[word[0] != " " :] or [self._b.piece_to_id(_SPACE)]
            if b"".join(map(self._b_bytes.__getitem__, b)) == word.encode():
                kept.append((word, a, b))
            else:
                changed.add(word)
        if kept:
            names, a_ids, b_ids = zip(*kept)
            self.update(zip(names, self.aligned(a_ids, b_ids)))
        return [[] if changed and not changed.isdisjoint(words) else words for words in parted]

    def aligned(self, a_ids: Sequence[list[int]], b_ids: Sequence[list[int]]) -> Iterator[Aligned]:
        """Groups and links of each word, from its ids in both vocabularies. All words are laid end to end and cut at once."""
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a_ids, b_ids))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((a_ids, n_a), (b_ids, n_b)))
        a_ends, b_ends = self._a_sizes[a].cumsum(), self._b_sizes[b].cumsum()
        word_ends = a_ends[n_a.cumsum() - 1]

        # Tokens of both up to each common end: there the groups are cut.
        at_a, at_b = (dict(zip(ends.tolist(), range(1, len(ends) + 1))) for ends in (a_ends, b_ends))
        common = sorted(at_a.keys() & at_b.keys())
        a_cuts, b_cuts = (np.fromiter(map(at.__getitem__, common), np.int64, len(common)) for at in (at_a, at_b))
        in_a, in_b = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)

        # Within a group, a new link starts wherever a token of either ends.
        ends = np.union1d(a_ends, b_ends)
        links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]

        # The ids of A stand before those of B in each group.
        a_after, b_after = np.zeros_like(a), np.zeros_like(b)
        a_after[a_cuts - 1] = 1
        b_after[b_cuts - 1] = 1
        b_after[n_b.cumsum() - 1] = 2
        listed = np.empty(len(a) + len(b), np.int64)
        listed[np.arange(len(a)) + np.repeat(b_cuts - in_b, in_a)] = a * 2 + a_after
        listed[np.arange(len(b)) + np.repeat(a_cuts, in_b)] = self._b_listed_from + b * 3 + b_after
        groups = "".join(map(self._listed.__getitem__, listed.tolist())).split("\n")

        n_groups = np.diff(np.searchsorted(common, word_ends, "right"), prepend=0)
        counts = np.stack([n_a, n_b, n_groups], 1).tobytes()
        packed, stops = links.tobytes(), (8 * np.searchsorted(ends, word_ends, "right")).tolist()
        for i, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield Aligned(counts[24 * i : 24 * i + 24], groups[i], packed[start:stop])


class Vocabularies:
    """The files of both vocabularies, broadcast: a rank file for A and a sentence-piece model for B."""

    def __init__(self, spark: SparkSession, rank_path: str, model_path: str) -> None:
        workers_ready(spark)
        files = []
        for path in (rank_path, model_path):
            with open(path, "rb") as f:
                files.append(f.read())
        self.shared = spark.sparkContext.broadcast(tuple(files))


def _aligned_text(vocabularies: Vocabularies, text: Column, digests: bool) -> Column:
    """struct<n_a, n_b, n_groups, groups, links> of a text."""
    shared = vocabularies.shared

    @F.arrow_udf("n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>")
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _loaded(shared.value)
        for texts in text_groups(batches):
            counts, groups, links = [], [], []
            for words in aligner.words(texts):
                own = zip(*(map(aligner.__getitem__, words) if words else [_NOTHING]))
                counts.append(np.frombuffer(b"".join(next(own)), np.int64).reshape(-1, 3).sum(0))
                whole = ";".join(next(own))
                groups.append(hashlib.sha256(whole.encode()).hexdigest() if digests and whole else whole)
                links.append(b"".join(next(own)))
            ends = np.cumsum([0, *map(len, links)]) // 8
            values = pa.Array.from_buffers(pa.int64(), int(ends[-1]), [None, pa.py_buffer(b"".join(links))])
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            columns = [*map(pa.array, np.array(counts).T), pa.array(groups, pa.string()), listed]
            yield pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "groups", "links"])

    return aligned(text)


def align_tokens(
    docs: DataFrame,
    vocabularies: Vocabularies,
    *,
    text_col: str = "text",
    id_col: str = "doc_id",
    digests: bool = False,
) -> DataFrame:
    """For each document how its tokens in both vocabularies lie over each other.

    Returns ``id_col`` and:

    * n_a, n_b, n_groups, n_links: numbers of tokens, groups and links;
    * n_best: links of which no other pair with the same B id is more frequent in all documents;
    * count_sum: the sum, over links, of how often all documents have such a link;
    * groups: ``a1,a2|b1;a3|b2,b3`` with the ids of A and B, or its SHA-256 in hex with ``digests``.

    Null and empty texts have no tokens, nor have texts that B does not give back
    byte by byte: numbers are 0 and groups is empty. Rows that share an id are
    aligned each for itself. Other columns are not read.
    """
    own = _aligned_text(vocabularies, F.col(text_col), digests)
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), own.alias("own"))
    rows = stored(rows.select("id", "row", "own.*"), "aligned", compression="zstd")
    links = rows.select("row", F.explode("links").alias("link"))

    counts = links.groupBy("link").agg(F.count("*").alias("n"))
    # A B id has no more pairs than A has ids.
    most = F.max("n").over(Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF)))
    pairs = stored(counts.select("link", "n", (F.col("n") == most).alias("best")), "links")
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    is_common = F.col("n") * COMMON_PAIRS > F.lit(total)

    # Frequent pairs have most of the links. The links of the others are dealt out: none of them is a hot key.
    seen = links.join(F.broadcast(pairs.where(is_common)), "link", "left")
    rest = seen.where("n IS NULL").select("row", "link").join(pairs.where(~is_common), "link")
    weights = [part.groupBy("row").agg(F.sum("n").alias("n"), F.count_if("best").alias("best")) for part in (seen.where("n IS NOT NULL"), rest)]
    sums = weights[0].unionByName(weights[1]).groupBy(F.col("row").alias("of")).agg(F.sum("n").alias("n"), F.sum("best").alias("best"))
    return rows.join(sums, rows["row"] == sums["of"], "left").select(
        F.col("id").alias(id_col),
        "n_a",
        "n_b",
        "n_groups",
        F.size("links").cast("bigint").alias("n_links"),
        F.coalesce("best", F.lit(0)).alias("n_best"),
        F.coalesce("n", F.lit(0)).alias("count_sum"),
        "groups",
    )


_LOADED: dict = {}


def _loaded(files: tuple[bytes, bytes]) -> Aligner:
    """The aligner of these files, kept by the worker from batch to batch."""
    key = hash(files)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Aligner(*files)
    return _LOADED[key]
