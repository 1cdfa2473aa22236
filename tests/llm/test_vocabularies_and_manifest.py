"""Word-level BPE, aligned vocabularies and the Merkle manifest against plain single-process versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm import alignment
from touchline.llm.alignment import Aligner, Vocabularies, align_tokens
from touchline.llm.manifest import build_manifest, folded, proof_digests
from touchline.llm.wordbpe import WordBpe, WordVocabulary

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, RANKS, JSON_A, MODEL = (
    os.path.join(FOLDER, n) for n in ("word_bpe_49k.json", "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model")
)
# Pieces of text that tokenizers treat in different ways: accents apart from letters, endings, marks, kinds of white space.
PARTS = ["a", "th", "ing", "é", "é", "̣", "'s", " 's", "'re", "'", "!", "7", "漢字", "👍🏽", "ß", "Σ", "İ", "가", "가", "ো"]
PARTS += [" ", "  ", "\n", "\r\n", "\t", "\xa0", "\x1c", "\x00", "▁", "<|endoftext|>", "<|start", "oftext|>", "<|ENDOFTEXT|>", "<s>", "<0x41>", "aaaa"]
TEXTS = [None, "", " ", "\n", "Kick-off is at 7, isn't it?", "the the the", "the the the", "a▁b", "x" * 3000, "漢字" * 700, "word " * 2000]


def random_texts(count: int, longest: int, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS if i % 2 else rng.sample(PARTS, 4), k=rng.randint(0, longest))) for i in range(count)]


def documents(spark, texts):
    # The second column clashes with one of the results, and ids repeat.
    return spark.createDataFrame([(i // 2, "x", t) for i, t in enumerate(texts)], "doc_id bigint, n_groups string, text string")


def test_joined_halves_are_the_encoding_of_the_whole():
    with open(WORDS, encoding="utf-8") as f:
        file = f.read()
    plain = Tokenizer.from_str(file)
    halved = WordVocabulary(file, longest=8, window=2, max_cached=1)
    for text in random_texts(1500, 60) + [t or "" for t in TEXTS]:
        expected = plain.encode(text, add_special_tokens=False).ids
        packed = halved.encode([text])[0]
        assert np.frombuffer(packed, "<u4").tolist() == expected, repr(text)
        assert halved.decode(packed) == plain.decode(expected, skip_special_tokens=False)


def test_word_tokens_of_a_table(spark):
    plain = Tokenizer.from_file(WORDS)
    bpe = WordBpe(spark, WORDS, longest=64)
    docs = documents(spark, TEXTS).withColumn("ids", bpe.encode(F.col("text")))
    rows = docs.withColumn("back", bpe.decode(F.col("ids"))).collect()
    for text, row in zip(TEXTS, rows, strict=True):
        expected = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.back == plain.decode(expected, skip_special_tokens=False)
    assert docs.limit(0).count() == 0


def plainly_aligned(text, a_tokenizer, b_tokenizer, aligner):
    """(n_a, n_b, groups, links) over the whole text, by comparing all tokens with all."""
    a = a_tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
    b = b_tokenizer.encode(text) if text else []
    a_bytes = [aligner._a.decode_single_token_bytes(i) for i in a]
    b_bytes = [aligner._b_bytes[i] for i in b]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return 0, 0, [], []
    a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
    groups, start = [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        inside = [[str(i) for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a, a_ends), (b, b_ends))]
        groups.append("|".join(map(",".join, inside)))
        start = end
    spans = [list(zip(ids, [0, *ends], ends)) for ids, ends in ((a, a_ends), (b, b_ends))]
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if max(s, t) < min(e, f)]
    return len(a), len(b), groups, links


@pytest.fixture(scope="module")
def plain():
    with open(RANKS, "rb") as ranks, open(MODEL, "rb") as model:
        aligner = Aligner(ranks.read(), model.read())
    a = Tokenizer.from_file(JSON_A)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    return lambda text: plainly_aligned(text, a, b, aligner)


def test_alignment_equals_a_plain_version(spark, plain, monkeypatch):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", 100)  # most pairs are then dealt out
    texts = [t for t in TEXTS if len(t or "") < 3000] + random_texts(300, 15) + ["the match was played on a wet night"] * 20
    expected = [plain(t) for t in texts]
    count = Counter(link for *_, links in expected for link in links)
    most: dict[int, int] = {}
    for (_, b), n in count.items():
        most[b] = max(most.get(b, 0), n)
    wanted = [
        (i // 2, n_a, n_b, len(groups), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), ";".join(groups))
        for i, (n_a, n_b, groups, links) in enumerate(expected)
    ]
    vocabularies = Vocabularies(spark, RANKS, MODEL)
    docs = documents(spark, texts)
    assert sorted(map(tuple, align_tokens(docs, vocabularies).collect())) == sorted(wanted)
    assert align_tokens(docs.limit(0), vocabularies).count() == 0


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and, per leaf, what stands left and right of its branch on each level."""
    proofs: list[list[tuple[str, str]]] = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(below):
            for leaf in leaves:
                other = nodes[i ^ 1] if i ^ 1 < len(nodes) else ""
                proofs[leaf].append((other, "") if i % 2 else ("", other))
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        below = [sum(below[i : i + 2], []) for i in range(0, len(below), 2)]
    return nodes[0], proofs


def test_manifest_equals_a_plain_tree(spark):
    """Groups of 1 to 700 leaves take up to two steps; one more group has no name."""
    sizes = {None: 3, "": 1, "de": 2, "en": 700, "fr": 257}
    rows = [(i if i % 50 else None, lang, None if i % 9 == 0 else f"text {i % 40}") for lang, n in sizes.items() for i in range(n)]
    rows += [(5, "en", "text 5")] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").withColumn("root", F.lit("clash"))
    kept = build_manifest(docs, fields=["doc_id", "text"], extra={"proof_of": F.col("text")})
    found = kept.withColumns({"folded": folded(F.col("leaf"), F.col("proof")), "siblings": proof_digests(F.col("proof"))}).collect()

    def leaf(row):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])])

    trees = {}
    for lang in sizes:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[lang] = own, *plain_tree([leaf(r) for r in own])
    root, upper = plain_tree([subroot for _, subroot, _ in trees.values()])
    wanted = [
        (r[0], leaf(r), subroot, root, "".join(a + b for a, b in proof + above), root)
        for (own, subroot, proofs), above in zip(trees.values(), upper)
        for r, proof in zip(own, proofs)
    ]
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.siblings, r.folded) for r in found), key=str) == sorted(wanted, key=str)


def test_manifest_of_one_document_and_of_none(spark):
    docs = spark.createDataFrame([(1, "en", "only")], "doc_id bigint, lang string, text string")
    row = build_manifest(docs, fields=["text"]).first()
    assert (row.leaf, row.proof) == (row.root, "") and row.leaf == row.subroot == digest("4:only")
    assert build_manifest(docs.limit(0), fields=["text"]).count() == 0
