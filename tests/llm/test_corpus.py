"""The corpus operators against plain single-process versions, on small made-up rows.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm import brute
from touchline.llm import language
from touchline.llm.components import connected_components
from touchline.llm.exact import CuckooIndex, exact_duplicates
from touchline.llm.licenses import scan_licenses
from touchline.llm.lines import without_repeated_lines
from touchline.llm.mixing import mix_sources, mixed_documents
from touchline.llm.passages import without_repeated_passages
from touchline.llm.personal import find_personal_data, listed
from touchline.llm.quality import accepted_cutoff, judge_quality
from touchline.llm.simhash import near_duplicates
from touchline.llm.tokens import ByteBpe, tokens_by_rank

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, copies string, start int"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _texts() -> dict[int, str | None]:
    rng = random.Random(3)
    words = ["alpha", "beta", "Gamma", "délta", "omega's", "it'll", "12", "#", "漢字", "zeta", "kilo", "lima", "mike"]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = make(60), make(300)
    near = base.split()
    near[150] = "changed"
    fixed = [
        None, "", " \n\t", "x", "x ", "1 2 3", "\x00\x1c\x85 !", base, base, base.replace(" ", "  "), " ".join(near),
        make(30) + passage + make(30), passage, make(40) + "\n" + passage, make(200_000),
        "Released under the MIT License.\nUnder the MIT license. CC BY-NC 4.0", "Licensed under the Apache License, Version 2.0.",
        "Licensed under the GNU General Public License, version 3.",
        "write to a.b@c.example.org_x@d.example, ip 10.0.0.255 or 10.0.0.256, 1.2.3.4.5.6.7.8",
        "card 4111 1111 1111 1111, 4111-1111-1111-1112, +1 (555) 010-9999 and +12", "account DE89 3704 0044 0532 0130 00 there",
        "one two three four five six seven eight " * 5, "a line\nb line\na line\n\n \n#$%", "9" * 5000, "a" * 5000,
    ]
    return dict(enumerate(fixed + [make(rng.randint(1, 80)) for _ in range(40)]))


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    """Every text once, with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else "xy"[i % 2], None if i % 5 == 0 else f"s{i % 3}", "own", "own", 1) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def _by_id(df) -> dict:
    rows = df.collect()
    assert len(rows) == len(TEXTS)
    return {r["doc_id"]: tuple(r)[1:] for r in rows}


def test_near_duplicates(docs):
    got = _by_id(near_duplicates(docs).select("doc_id", "fingerprint", "component_id"))
    prints = {i: brute.fingerprint(t) for i, t in TEXTS.items()}
    groups = brute.components(prints)
    assert {i: (f % (1 << 64), c) for i, (f, c) in got.items()} == {i: (prints[i], groups[i]) for i in TEXTS}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(1000, i) for i in range(900, 930)] + [(5, 5), (77, 77)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == dict.fromkeys(range(41), 0) | dict.fromkeys([*range(900, 930), 1000], 900)


def test_exact_duplicates(docs):
    assert _by_id(exact_duplicates(docs, max_live=3)) == brute.exact(TEXTS)


def test_cuckoo_index_grows_and_forgets():
    index = CuckooIndex(buckets=2)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, d in enumerate(digests):
        index.insert(d, i)
    assert [index.get(d) for d in digests] == list(range(3000))
    assert all(index.delete(d) for d in digests[::2]) and not index.delete(digests[0])
    assert [index.get(d) for d in digests] == [None if i % 2 == 0 else i for i in range(3000)]
    assert len(index) == 1500


def test_repeated_passages(docs):
    got = without_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    assert _by_id(got) == brute.repeated_bytes(TEXTS)


def test_license_phrases_and_notices(docs):
    found = _by_id(scan_licenses(docs).select("doc_id", "licenses.*"))
    assert {i: r[:5] for i, r in found.items()} == {i: brute.licenses(t) for i, t in TEXTS.items()}
    assert found[17][5:] == ("gpl-3", 1.0) and found[7][5:] == ("", 0.0)


def test_personal_data(docs):
    found = _by_id(find_personal_data(docs).select("doc_id", listed(F.col("base_spans")), listed(F.col("spans"))))
    expected = {i: ",".join(f"{k}:{s}:{e}" for s, _, e, k in brute.personal(t)) for i, t in TEXTS.items()}
    assert {i: r[0] for i, r in found.items()} == expected
    assert "iban:8:35" in found[20][1]


def _spans_of(spark, texts: list[str]) -> list[list[str]]:
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id")
    return [[f"{s.kind} {t[s.start : s.end]}" for s in r.spans] for t, r in zip(texts, found.collect())]


def test_account_numbers_end_at_their_length(spark):
    """The numbers are the usual public examples, not accounts."""
    compact, spaced, british = "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19"
    texts = [f"{compact} BIC COBADEFFXXX", f"{spaced} The", f"pay {spaced} 50 EUR", f"{british} {compact} {spaced}", f"{compact}1", f"x{compact}"]
    ibans = [[x[5:] for x in spans if x.startswith("iban ")] for spans in _spans_of(spark, texts)]
    assert ibans == [[compact], [spaced], [spaced], [british, compact, spaced], [], []]


def test_words_before_a_list_count_for_all_of_it(spark):
    """The numbers are made up."""
    numbers = [f"{n}-45-67{n % 90 + 10}" for n in range(123, 143)]
    texts = ["SSN " + ", ".join(numbers[:-1]) + " and " + numbers[-1], f"SSN {numbers[0]} " + "other words " * 5 + numbers[1], numbers[0]]
    assert _spans_of(spark, texts) == [[f"ssn {n}" for n in numbers], [f"ssn {numbers[0]}"], []]


def test_quality_measures(docs, spark):
    labels = spark.createDataFrame([(i, 1) for i in TEXTS], "doc_id bigint, quality int")
    found = _by_id(judge_quality(docs, labels))
    assert {i: r[:6] for i, r in found.items()} == {i: brute.quality(t) for i, t in TEXTS.items()}
    assert all(r[6] != r[5] for r in found.values())  # too few labels to prove any cutoff safe


def test_cutoffs_need_proof():
    assert accepted_cutoff(20, [0] * 49, 0.01, 0.05) is None
    assert accepted_cutoff(5000, [0] * 10 + [500] * 39, 0.01, 0.05) == 0.8


def test_few_labels_suffice_to_reject_symbols(spark):
    """Made-up texts: in each language 150 good ones, some with repeated lines, and 20 full of symbols."""
    word = lambda i, k: f"w{i}x{k}"
    good = lambda i: " ".join(word(i, k) for k in range(30)) + ("\nsame\nsame" if i % 50 == 0 else "")
    junk = lambda i: " ".join(word(i, k) + "#$" for k in range(30))
    rows = [(1000 * n + i, good(i) if i < 150 else junk(i), lang) for n, lang in enumerate(["aa", "bb", None]) for i in range(170)]
    labels = spark.createDataFrame([(i, int(i % 1000 < 150)) for i, _, _ in rows if i % 1000 < 160], "doc_id bigint, quality int")
    found = judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), labels).collect()
    assert not any(r.base_failed for r in found)
    assert not any(r.kept for r in found if r.doc_id % 1000 >= 150)
    assert sum(not r.kept for r in found if r.doc_id % 1000 < 150) <= 9


def test_tokens_equal_the_reference_encoder(docs, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {t: i for i, t in enumerate(tokens_by_rank(f.read())) if t}
    encoder = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    bpe = ByteBpe(spark, path)
    coded = docs.select("doc_id", bpe.encode(F.col("text")).alias("t")).select("doc_id", "t.ids", "t.ends", bpe.decode(F.col("t.ids")))
    for i, (ids, ends, back) in _by_id(coded).items():
        text = TEXTS[i] or ""
        assert ids == encoder.encode_ordinary(text)
        assert bytes(back) == text.encode() and (ends[-1] if ends else 0) == len(back)


def test_mix_comes_near_its_targets(docs):
    rows = mix_sources(docs.where("doc_id <> 14")).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1
        assert all(r.copies <= 2 and r.size == len(brute.WORD.findall(TEXTS[r.doc_id] or "")) for r in own)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert mixed_documents(docs.where("doc_id <> 14")).count() == sum(r.copies for r in rows)


def test_later_copies_of_line_runs_go(spark):
    rows = [(1, "a\nb\nc"), (2, "x\na\n\nb\ny\na"), (3, None), (4, "c\nz"), (5, "w " * 60), (6, "q\n" + "w " * 60), (None, "a\nb")]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    kept = {r.doc_id: (r.text, r.n_removed, r.n_runs) for r in got.collect()}
    assert kept[2] == ("x\n\ny\na", 2, 2) and kept[6] == ("q", 1, 1)
    assert kept[1][0] == "a\nb\nc" and kept[3][0] is None and kept[4][0] == "c\nz" and kept[None][0] == "a\nb"


@pytest.mark.parametrize("min_words", [2, 5])
def test_repeated_lines_go_alone_or_in_runs(spark, min_words):
    rng = random.Random(5)
    lines = ["one", "two", "a b", "c d e", "f g h i j k l m n", "o p q r"]
    texts = {i: "\n".join(rng.choice(lines + [f"own{i} x{k}"]) for k in range(rng.randint(1, 7))) for i in range(60)}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in without_repeated_lines(table, min_words=min_words).collect()}
    assert got == brute.without_repeated_lines(texts, min_words)


def test_a_shared_line_goes_where_it_stands_alone(spark):
    rows = [(i, f"text {i}\nsubscribe to our weekly news by mail today\n{i}\nYes.\nend {i}") for i in range(3)]
    got = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[2] == "text 2\n2\nYes.\nend 2"


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    vocabulary = {"aa": ["tho", "wher", "ing", "the"], "bb": ["ção", "não", "que", "uma"], "cc": ["это", "как", "был"]}
    rows = [(i, " ".join(rng.choices(vocabulary[k], k=12)), k) for i in range(90) for k in vocabulary]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train(table.where("doc_id < 60"))
    tested = table.where("doc_id >= 60").withColumn("p", language.predict(table, F.col("text"), model))
    assert tested.where("p.lang_pred <> lang").count() == 0
    assert model.predict(None) == model.predict("12 !") == (language.UNDETERMINED, 0.0)


def test_a_rare_language_stays_in_the_sample(spark):
    rows = [(i, "the thing there", "aa") for i in range(5000)] + [(5000, "это как был", "bb")]
    model = language.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), max_per_language=50)
    assert model.langs == ["aa", "bb"] and model.predict("как это")[0] == "bb"


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert language.train(empty).predict("abc") == (language.UNDETERMINED, 0.0)
    for result in (
        near_duplicates(empty), exact_duplicates(empty), without_repeated_passages(empty), scan_licenses(empty),
        find_personal_data(empty), judge_quality(empty, labels), mix_sources(empty), without_repeated_lines(empty),
    ):
        assert result.count() == 0
