"""License notices: related licenses are told apart, and the join finds what a plain search finds."""

from __future__ import annotations

import random

import pytest

from touchline.llm.licenses import TEMPLATES, NoticeIndex, words_of

WORDS = sorted({w for t in TEMPLATES for w in words_of(t.encode())})
INDEX = NoticeIndex(TEMPLATES, {w: i % 7 for i, w in enumerate(WORDS)}, 0.9)


@pytest.mark.parametrize(
    ("notice", "label"),
    [
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
        ("Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", "cc-by-nc-sa"),
        ("Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "cc-by-nd"),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
            "Public License as published by the Free Software Foundation, either version 3 of the License.",
            "agpl",
        ),
        (
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
            "Public License as published by the Free Software Foundation; either version 2.1 of the License.",
            "lgpl",
        ),
        (
            "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation; either version 2 of the License.",
            "gpl",
        ),
    ],
)
def test_related_licenses_are_told_apart(notice, label):
    for text in (notice, "word " * 33 + notice + " more" * 50):
        assert list(INDEX.find(words_of(text.encode()))) == [label]


def plain_search(words: list[bytes]) -> dict[str, float]:
    """Every template against every block, without an index."""
    sets = {t: set(words_of(t.encode())) for t in TEMPLATES}
    hits = []
    for text, own in sets.items():
        span = len(text.split())
        telling = set().union(*[own - other for t, other in sets.items() if other < own and TEMPLATES[t] != TEMPLATES[text]])
        for start in range(0, max(len(words), 1), span):
            inside = set(words[start : start + 2 * span])
            share = len(own & inside) / len(own)
            if share >= 0.9 - 1e-9 and telling <= inside:
                hits.append((text, start, start + 2 * span, share))
    found: dict[str, float] = {}
    for text, start, stop, share in hits:
        longer = [h for h in hits if sets[text] < sets[h[0]] and h[1] < stop and start < h[2]]
        if not longer:
            found[TEMPLATES[text]] = max(found.get(TEMPLATES[text], 0), share)
    return found


def test_the_join_finds_what_a_plain_search_finds():
    rng = random.Random(2)
    seen = set()
    for _ in range(400):
        words: list[bytes] = []
        for template in rng.sample(sorted(TEMPLATES), rng.randint(0, 3)):
            notice = [w for w in words_of(template.encode()) if rng.random() < 0.96]
            words += [*rng.choices(WORDS, k=rng.randint(0, 40)), *notice]
        found = INDEX.find(words)
        assert found == pytest.approx(plain_search(words))
        seen |= found.keys()
    assert seen == set(TEMPLATES.values())
