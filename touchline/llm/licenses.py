"""License notices in texts: exact phrases, and a set-similarity join with notice templates.

A template is found in a block of text that holds at least a share of its words.
The join is exact and looks at few blocks: words are ordered by how many documents
have them, rarest first, and a block with enough of a template's words must have
one of the template's first few.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import utf8, workers_ready

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Wording of common license notices, by the license they stand for.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under the gnu affero general public license version 3": "agpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public "
    "license as published by the free software foundation": "agpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public "
    "license as published by the free software foundation": "lgpl",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "licensed under a creative commons attribution noderivatives 4 0 international license": "cc-by-nd",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "licensed under a creative commons attribution noncommercial sharealike 4 0 international license": "cc-by-nc-sa",
    "licensed under a creative commons attribution noncommercial noderivatives 4 0 international license": "cc-by-nc-nd",
}

# All bytes but digits, a-z and those of characters beyond ASCII part words.
_PARTING = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The text's words, A-Z as a-z."""
    return text.lower().translate(_PARTING).split()


@dataclass(frozen=True)
class Template:
    """A notice's words, rarest first, how many of them a block must have, and which it cannot lack.

    Some notices are others with a word more, such as "noncommercial". That word must
    be there.
    """

    label: str
    words: tuple[bytes, ...]
    span: int
    needed: int
    telling: frozenset[bytes]

    @property
    def prefix(self) -> tuple[bytes, ...]:
        return self.words[: len(self.words) - self.needed + 1]


class NoticeIndex:
    """Templates by the words of their prefixes."""

    def __init__(self, templates: Mapping[str, str], documents_with: Mapping[bytes, int], containment: float) -> None:
        self._by_word: dict[bytes, list[Template]] = {}
        every: list[Template] = []
        self._rank = {w: i for i, w in enumerate(sorted(documents_with, key=lambda w: (documents_with[w], w)))}
        sets = {text: frozenset(words_of(text.encode())) for text in templates}
        for text, label in templates.items():
            shorter = [other for t, other in sets.items() if other < sets[text] and templates[t] != label]
            telling = frozenset().union(*[sets[text] - other for other in shorter])
            own = sorted(sets[text], key=self._rank.__getitem__)
            template = Template(label, tuple(own), len(text.split()), math.ceil(containment * len(own) - 1e-9), telling)
            every.append(template)
            for word in template.prefix:
                self._by_word.setdefault(word, []).append(template)
        # For each template those that have all its words and more.
        self._longer = {t: [o for o in every if o.label != t.label and set(t.words) < set(o.words)] for t in every}
        self._prefixes = frozenset(self._by_word)

    def find(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the templates that some block of the text holds, each with the largest share found.

        Blocks are twice as long as the notice and start at every multiple of its
        length, so a notice always lies whole in one of them. Where a notice is found
        that has all words of another one and more, the other one is not.
        """
        if self._prefixes.isdisjoint(words):
            return {}
        hits: dict[tuple[Template, int], float] = {}
        tried: set[tuple[int, int]] = set()
        for at, word in enumerate(words):
            for t in self._by_word.get(word, ()):
                for block in {max(at // t.span - 1, 0), at // t.span}:
                    if (id(t), block) in tried:
                        continue
                    tried.add((id(t), block))
                    inside = set(words[block * t.span : (block + 2) * t.span])
                    if len(inside) < t.needed or not t.telling <= inside:
                        continue
                    missing = 0
                    for w in t.words:  # by position: stop once the words left cannot suffice
                        missing += w not in inside
                        if missing > len(t.words) - t.needed:
                            break
                    else:
                        hits[t, block] = 1 - missing / len(t.words)
        found: dict[str, float] = {}
        for (t, block), share in hits.items():
            start, stop = block * t.span, (block + 2) * t.span
            if not any((o, k) in hits for o in self._longer[t] for k in range(start // o.span - 1, (stop - 1) // o.span + 1)):
                found[t.label] = max(found.get(t.label, 0.0), share)
        return found


def phrase_places(words: list[bytes], phrases: Mapping[str, str]) -> list[tuple[int, str]]:
    """(first word, label) wherever a phrase's words stand consecutively."""
    line = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in phrases.items():
        sought, at, seen, word = f" {phrase} ".encode(), -1, 0, 0
        while (at := line.find(sought, at + 1)) >= 0:
            word += line.count(b" ", seen, at)
            seen = at
            places.append((word, label))
    return places


def _documents_with(docs: DataFrame, text: Column, words: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each of the templates' words occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for t in utf8(batch[0]):
                total.update(words.intersection(words_of(t)))
        yield pa.record_batch([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], ["word", "n"])

    counted = docs.select(text.alias("text")).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return dict.fromkeys(words, 0) | {bytes(r["word"]): r["n"] for r in counted.collect()}


def scan_licenses(
    docs: DataFrame,
    *,
    text_col: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    containment: float = 0.9,
) -> DataFrame:
    """``docs`` with a struct column ``licenses`` that says which notices each text has.

    Its fields: n_words; n_base, first_word and last_word for the places of
    ``phrases`` (null without any); base_labels and labels, sorted and joined by
    commas; score, 1 with a phrase, else the largest share of a template's words
    found, or 0. Null and empty texts have no words. A column ``licenses`` is replaced.
    """
    workers_ready(docs.sparkSession)
    vocabulary = frozenset(w for t in templates for w in words_of(t.encode()))
    index = NoticeIndex(templates, _documents_with(docs, F.col(text_col), vocabulary), containment)
    fields = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def scan(text: bytes) -> tuple:
        words = words_of(text)
        places, notices = phrase_places(words, phrases), index.find(words)
        base = {label for _, label in places}
        starts = [at for at, _ in places]
        score = 1.0 if places else max(notices.values(), default=0.0)
        return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(base | notices.keys())), score

    @F.arrow_udf("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double")
    def scanned(texts: pa.Array) -> pa.Array:
        columns = list(zip(*map(scan, utf8(texts)))) or [()] * len(fields)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], fields)

    return docs.withColumn("licenses", scanned(F.col(text_col)))
