"""Plain single-process versions of the corpus operators, to compare with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def fingerprint(text: str | None, width: int = 4) -> int:
    words = WORD.findall(lower_ascii(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], distance: int = 4) -> dict[int, int]:
    """Smallest id reachable from each id over links of at most ``distance`` differing bits."""
    left, out = sorted(prints), {}
    while left:
        group, left = [left[0]], left[1:]
        for i in group:
            near = [j for j in left if (prints[i] ^ prints[j]).bit_count() <= distance]
            group += near
            left = [j for j in left if j not in set(near)]
        out |= dict.fromkeys(group, min(group))
    return out


def licenses(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    places = [(i, n) for p, n in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    at = [i for i, _ in places]
    return len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({n for _, n in places}))


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, order of kind, end, kind) of the four basic kinds."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return sorted(
        (m.start(), i, m.end(), kind)
        for i, (kind, (pattern, valid)) in enumerate(kinds.items())
        for m in re.finditer(pattern, text or "")
        if valid(m[0])
    )


def quality(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def exact(texts: dict[int, str | None]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append(i)
    out = {}
    for own, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        out |= {i: (keep, len(ids), i == keep, hashlib.sha256(own.encode()).hexdigest()) for i in ids}
    return out


def without_repeated_lines(texts: dict[int, str], min_words: int) -> dict[int, str]:
    """Texts less the lines in any run of ``min_words`` words or more that has an earlier copy."""
    lines = {i: texts[i].split("\n") for i in sorted(texts)}
    seen: set[tuple] = set()
    out = {}
    for i, own in lines.items():
        gone = set()
        for start in range(len(own)):
            runs = [tuple(own[start:end]) for end in range(start + 1, len(own) + 1)]
            for run in runs:
                if len(WORD.findall(" ".join(run))) >= min_words:
                    if run in seen:
                        gone |= set(range(start, start + len(run)))
                    seen.add(run)
        out[i] = "\n".join(x for at, x in enumerate(own) if at not in gone)
    return out


def repeated_bytes(texts: dict[int, str | None], width: int = 50) -> dict[int, tuple]:
    """(bytes, removed, runs removed, SHA-256 of what stays) of each text."""
    first: dict[bytes, int] = {}
    out = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - width + 1):
            if first.setdefault(data[at : at + width], i) < i:
                gone[at : at + width] = b"\1" * width
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()
    return out
