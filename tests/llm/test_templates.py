"""Boilerplate lines against a plain statement of which ones go, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from dayfold.llm import templates

SCHEMA = "doc_id long, text string, dropped string, copied long, held string, row string, n_dropped_lines string"


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, t, "own", 7, "own", "own", "own") for i, t in rows], SCHEMA).repartition(3)


def template(line: str) -> str | None:
    words = ["*" if re.search("[0-9]", w) else w for w in line.split()]
    constant = sum(bool(re.search(r"[^\W\d_]", w)) for w in words)
    return " ".join(words) if "*" in words and constant >= 5 and 3 * constant >= 2 * len(words) else None


def without_boilerplate(rows: list[tuple]) -> dict[int, tuple[str | None, int]]:
    held = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            held["line", line].add(doc)
            held["template", template(line)].add(doc)

    def goes(doc: int, line: str) -> bool:
        if not re.search(r"[^\W_]", line):
            return False
        n, same, alike = len(line.split()), held["line", line], held["template", template(line)]
        least = 2 if n > 50 else 10 if n < 5 else 3
        return len(same) >= least and min(same) < doc or template(line) is not None and len(alike) >= 3 and min(alike) < doc

    kept = {d: [x for x in (t or "").split("\n") if not goes(d, x)] for d, t in rows}
    return {d: (t if t is None else "\n".join(kept[d]), (t or "").count("\n") + 1 - len(kept[d])) for d, t in rows}


def test_same_lines_go_as_by_brute_force(spark):
    rng = random.Random(8)
    words = ["order", "number", "was", "sent", "on", "to", "you", "by", "us", "7", "2024-05-06", "id9x", "The", "*"]
    lines = [" ".join(rng.choices(words, k=rng.choice([1, 3, 4, 6, 6, 7, 12, 51]))) for _ in range(60)]
    lines += [re.sub("[0-9]+", lambda m: str(rng.randrange(99)), x) for x in lines for _ in range(2)] + ["", " \t", "...", "}"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 8)))) for i in range(0, 120, 2)] + [(500, None), (501, "")]
    out = templates.drop_repeated_lines(table(spark, rows)).collect()
    assert {r.doc_id: (r.text, r.n_dropped_lines) for r in out} == without_boilerplate(rows)
    assert {(r.dropped, r.copied, r.held, r.row) for r in out} == {("own", 7, "own", "own")}
    assert templates.keep_own_text(table(spark, rows)).columns == table(spark, rows).columns


def test_unique_text_stays(spark):
    rng = random.Random(9)
    rows = [(i, "\n".join(" ".join(str(rng.randrange(1000)) for _ in range(6)) for _ in range(3)) + f"\n| item{i} | {i * 3} | {i * 7}.00 | ok |") for i in range(5)]
    rows += [(10 + i, f"He told me that he was going {w}") for i, w in enumerate(["home", "out", "abroad", "crazy"])]
    for operator in (templates.drop_repeated_lines, templates.keep_own_text):
        assert {r.doc_id: r.text for r in operator(table(spark, rows)).collect()} == dict(rows)


def test_boilerplate_with_ids_and_dates_goes(spark):
    rows = [(i, f"This page was last changed by user{i} on 2024-0{i + 1}-11 at {i}:30\nmy own words, text {'abcde'[i]}") for i in range(5)]
    out = {r.doc_id: r.text for r in templates.drop_repeated_lines(table(spark, rows)).collect()}
    assert out == {0: rows[0][1]} | {i: rows[i][1].split("\n")[1] for i in range(1, 5)}
