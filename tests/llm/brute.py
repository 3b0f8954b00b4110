"""Plain Python versions of the corpus operators, over a list of (doc_id, text)."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CONTENT = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def windows(words: list[str], size: int) -> list[tuple]:
    return [tuple(words[i: i + size]) for i in range(len(words) - size + 1)]


def stats(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    seen = windows(words, 8)
    times = Counter(seen)
    again = {i + k for i, w in enumerate(seen) if times[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def contamination(docs, items, size: int = 10) -> dict:
    wanted = defaultdict(set)
    for item, text in items:
        words = CONTENT.findall(lower(text or ""))
        for w in [tuple(words)] if 0 < len(words) < size else windows(words, size):
            wanted[w].add(str(item))
    sizes = {len(w) for w in wanted}
    out = {}
    for doc, text in docs:
        words, hit, found = CONTENT.findall(lower(text or "")), set(), set()
        for n in sizes:
            for i, w in enumerate(windows(words, n)):
                if w in wanted:
                    hit.update(range(i, i + n))
                    found |= wanted[w]
        out[doc] = (len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    return out


def copies(docs, size: int = 20) -> dict:
    seen, out = set(), {}
    for doc, text in sorted(docs, key=lambda d: d[0]):
        words, gone = WORD.findall(text or ""), set()
        for i, w in enumerate(windows(words, size)):
            if w in seen:
                gone.update(range(i, i + size))
            seen.add(w)
        out[doc] = (len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def near(docs, percent: int = 85, size: int = 5) -> dict:
    """doc_id: (set size, component), by comparing every pair that shares a shingle."""
    sets = {}
    for doc, text in docs:
        words = WORD.findall(lower(text or ""))
        sets[doc] = set(windows(words, size)) if len(words) >= size else {tuple(words)} - {()}
    holders, root = defaultdict(list), {d: d for d in sets}
    for doc, shingles in sets.items():
        for s in shingles:
            holders[s].append(doc)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, shingles in sets.items():
        for b, both in Counter(d for s in shingles for d in holders[s] if d > a).items():
            if 100 * both >= percent * (len(shingles) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(s), find(d)) for d, s in sets.items()}


BASE = (
    ("assign", re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)


def secrets(text: str | None) -> tuple:
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, group, least) in enumerate(BASE)
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    counts = Counter(kind for _, _, kind, _ in found)
    return counts["assign"], counts["access"], counts["hex"], sha(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found)))
