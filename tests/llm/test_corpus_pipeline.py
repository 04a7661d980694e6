"""The whole pipeline on a small corpus made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from dayfold.llm import bpe


def test_clean_text_goes_through_and_copies_do_not(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randrange(2, 9))) for _ in range(3000)]
    clean = {i: "\n".join(" ".join(rng.choices(words, k=12)) + "." for _ in range(8)) for i in range(40)}
    passage = " ".join(rng.choices(words, k=60))
    clean[5] += f"\n{passage}"
    changed = clean[3].split(" ")
    changed[20] = "changed"
    gone = {100: clean[1], 101: " ".join(changed), 102: "too short", 103: None, 104: "same words again " * 40}
    rows = [*clean.items(), (50, f"{clean[7][::-1]}\n{passage}"), *gone.items()]
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), "own") for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars long, dropped string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(out) == [*clean, 50]
    encode = bpe._encoding(bpe._ranks(None)).encode_ordinary
    assert {i: list(r.ids) for i, r in out.items()} == {i: encode(t) for i, t in (clean | {50: clean[7][::-1]}).items()}
