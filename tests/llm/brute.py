"""Small documents made up for the tests, and plain statements of what the operators return."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_dropped_lines string, rate double"
WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def documents(seed: int = 1) -> list[tuple]:
    """Random texts with copies, edited copies, shared passages, odd characters, NULL and empty texts."""
    rng = random.Random(seed)
    words = ["the", "Tree", "é", "über", "a", "of", "12.5", "x#y", "\u2003wide", "日本", "river", "stone", "with", "don't"]

    def text(n: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(n))

    passage, long = text(60), text(20_000)
    texts = [None, "", " \n\t ", "one", "one two", "ONE two", long, long, "a" * 3000, passage]
    for _ in range(40):
        own = text(rng.randrange(1, 160))
        edited = own.split(" ")
        edited[rng.randrange(len(edited))] = "changed"
        texts += [own, own, " ".join(edited), own + passage + text(5)]
    rng.shuffle(texts)
    return [(i * 3 + 1, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", None]), "kept", 0.5) for i, t in enumerate(texts)]


def shingles(text: str | None, n: int) -> frozenset:
    words = WORD.findall((text or "").translate(LOWER))
    return frozenset(tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))) if words else frozenset()


def groups(rows: list[tuple], n: int, percent: int) -> dict[int, int]:
    sets = {r[0]: shingles(r[1], n) for r in rows}
    root = {i: i for i in sets}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in sets}


def without_repeats(rows: list[tuple], length: int) -> dict[int, tuple]:
    seen: set[bytes] = set()
    out = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        own = {data[p : p + length] for p in range(len(data) - length + 1)}
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if data[p : p + length] in seen:
                gone[p : p + length] = b"\1" * length
        seen |= own
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out
