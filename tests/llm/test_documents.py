"""Operators on documents against brute-force versions, on small rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dayfold.llm import bpe, jaccard, mixing, packed, personal, quality, suffixes, templates
from dayfold.llm.components import connected_components
from dayfold.llm.textbytes import SpanHasher
from tests.llm import brute


@pytest.fixture(scope="module")
def rows():
    return brute.documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, brute.SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], brute.SCHEMA)


@pytest.mark.parametrize("length", [50, 21])
def test_repeated_passages(docs, rows, length):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffixes.remove_repeated_passages(docs, length).collect()}
    assert got == brute.without_repeats(rows, length)


def test_hot_passages_are_compared_window_by_window(docs, rows, monkeypatch):
    monkeypatch.setattr(suffixes, "_HOT", 2)
    layout, texts = suffixes.Layout(50), [(r[1] or "").encode() for r in rows[:40]]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    _, _, first, last = suffixes.named_suffixes(data, offsets, layout)
    windows = [p for a, b in zip(first, last, strict=True) for p in range(a, b + 1)]
    assert windows == [p for a, t in zip(offsets, texts, strict=False) for p in range(a, a + len(t) - 49)]


def test_a_common_beginning_fills_no_single_partition(spark):
    rng = random.Random(2)
    # Of many possible beginnings, the one by whose hash most windows are named.
    line = min((chr(c) * 20 for c in range(33, 127)), key=lambda x: SpanHasher(np.frombuffer(x.encode(), np.uint8))(np.array([0]), np.array([20]))[0])
    rows = [(i, "".join(rng.choices("abcdefgh ", k=40)) + line + "".join(rng.choices("abcdefgh ", k=40))) for i in range(5000)]
    rows += [(5000 + i, f"{text}x") for i, text in rows[:50]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    layout, parts = suffixes.Layout(50), 8
    sent = suffixes.repeated_suffixes(packed.homes(docs, parts, 0), layout, parts, 400)
    sizes = [r.n for r in sent.where("octet_length(strings) > 0").groupBy("part").agg(F.sum(F.octet_length("ids") / 8).alias("n")).collect()]
    assert len(sizes) == parts and max(sizes) < 2 * sum(sizes) / parts
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffixes.remove_repeated_passages(docs).collect()}
    assert got == brute.without_repeats(rows, 50)


def test_short_chance_repeats_send_no_suffixes(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=24)) for _ in range(30)]  # any word occurs often, hardly any two in the same order
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=12))) for i in range(40)], "doc_id long, text string")
    layout, parts = suffixes.Layout(50), 8
    sent = suffixes.repeated_suffixes(packed.homes(docs, parts, 0), layout, parts, 40).agg(F.sum(F.octet_length("ids") / 8)).first()[0]
    texts = [r.text.encode() for r in docs.collect()]
    named = suffixes.named_suffixes(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), layout)[0]
    assert sent < 0.6 * len(named)


def test_groups_follow_the_size_of_the_texts(spark):
    docs = spark.createDataFrame([(i, "x" * 1000) for i in range(240)], "doc_id long, text string")
    assert packed.text_partitions(docs, 1000) == 80 == 2 * packed.text_partitions(docs.where("doc_id < 120"), 1000)
    assert packed.text_partitions(docs.limit(0)) == packed.partition_count(spark)


def test_passages_without_rows_or_ids(spark):
    assert suffixes.remove_repeated_passages(empty(spark)).count() == 0
    same = spark.createDataFrame([(None, "x" * 60), (5, "x" * 60), (5, "x" * 60), (7, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in suffixes.remove_repeated_passages(same).collect())
    assert got == [(0, 60), (5, 0), (5, 0), (7, 0)]


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_similar_groups(docs, rows, n, percent):
    want = brute.groups(rows, n, percent)
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in jaccard.similar_groups(docs, n, percent).collect()}
    assert got == {i: (c, len(brute.shingles(dict((r[0], r[1]) for r in rows)[i], n))) for i, c in want.items()}


def test_large_groups_are_split_without_losing_links(docs, rows):
    got = {r.doc_id: r.component_id for r in jaccard.similar_groups(docs, 1, 50, task_grams=60).collect()}
    assert got == brute.groups(rows, 1, 50)


def test_edited_copies_are_seldom_compared(monkeypatch):
    # Made-up sets: half of them differ from one text in few n-grams and link, half in too many.
    rng, n = np.random.default_rng(3), 200
    sets = []
    for i in range(n):
        own = np.arange(400, dtype=np.uint64)
        edited = rng.choice(400, 10 if i % 2 else 80, replace=False)
        own[edited] = 1000 * (i + 1) + edited
        sets.append(np.sort(own))
    compared, count = [], np.count_nonzero
    monkeypatch.setattr(jaccard.np, "count_nonzero", lambda *a, **k: compared.append(1) or count(*a, **k))
    groups = jaccard.link_sets(sets, 85)
    assert sorted(map(sorted, groups), key=len)[-1] == list(range(1, n, 2)) and len(groups) == n // 2 + 1
    assert len(compared) < 2 * n


def test_many_small_sets_are_dealt_out(spark, docs, rows):
    got = {r.doc_id: r.component_id for r in jaccard.similar_groups(docs, 1, 50, task_sets=3).collect()}
    assert got == brute.groups(rows, 1, 50)


def test_one_of_each_group_stays(spark, docs, rows):
    kept = jaccard.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(brute.groups(rows, 5, 80).values())
    assert jaccard.keep_one_of_each_group(empty(spark)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 200), (7, 7)], "u long, v long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 200: 100}


def test_quality_measures(docs, rows):
    got = {r.doc_id: tuple(r)[1:] for r in quality.measure_texts(docs, ["doc_id"]).collect()}
    for doc_id, text, *_ in rows:
        words, seen, copies, again = brute.WORD.findall(text or ""), set(), 0, {}
        for line in (text or "").split("\n"):
            if brute.WORD.search(line):
                copies += line in seen
                seen.add(line)
        for i in range(len(words) - 7):
            again.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {j for at in again.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        assert got[doc_id] == (len(words), sum(map(len, words)), symbols, copies, len(repeated))


def test_cutoffs_follow_the_group(spark):
    # Made-up measures: one source is full of symbols, another has none but for one document.
    rows = [(i, "en", "code", 100, 500, 80, 0, 0) for i in range(300)] + [(1000 + i, "en", "news", 100, 500, 0, 0, 0) for i in range(300)]
    rows += [(5000, "en", "news", 100, 500, 80, 0, 0), (5001, None, None, 100, 500, 0, 0, 0), (5002, "en", "news", 5, 25, 0, 0, 0)]
    measures = spark.createDataFrame(rows, "doc_id long, lang string, source string, " + ", ".join(f"{m} long" for m in quality.MEASURES))
    rejected = {r.doc_id for r in quality.judge(measures).where("NOT kept").collect()}
    assert rejected == {5000, 5002}
    assert quality.keep_good_documents(empty(spark)).count() == 0


def test_a_small_source_has_its_own_cutoffs(spark):
    # Made-up measures: a few pages of code beside a large source without symbols.
    rows = [(i, "en", "code", 100, 500, 80 + i % 3, 0, 0) for i in range(12)] + [(1000 + i, "en", "news", 100, 500, 0, 0, 0) for i in range(300)]
    rows += [(5000, "en", "code", 100, 500, 300, 0, 0)]
    measures = spark.createDataFrame(rows, "doc_id long, lang string, source string, " + ", ".join(f"{m} long" for m in quality.MEASURES))
    assert {r.doc_id for r in quality.judge(measures).where("NOT kept").collect()} == {5000}


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


@pytest.mark.parametrize(("chunk", "overlap"), [(50_000, 2_000), (100, 20)])
def test_token_ids_and_round_trip(docs, rows, ranks, chunk, overlap):
    encoded = bpe.encode_documents(docs, ranks, chunk, overlap)
    got = {r.doc_id: (r.ids, bytes(r.decoded)) for r in bpe.decode_documents(encoded, ranks).collect()}
    encode = bpe._encoding(ranks).encode_ordinary
    assert got == {i: (encode(t or ""), (t or "").encode()) for i, t, *_ in rows}


def test_repeated_long_rows_stay_apart(spark, ranks):
    twice = spark.createDataFrame([(1, "ab c" * 100)] * 2 + [(1, "x y" * 90)], "doc_id long, text string")
    got = sorted(len(r.ids) for r in bpe.encode_documents(twice, ranks, 100, 20).collect())
    encode = bpe._encoding(ranks).encode_ordinary
    assert got == sorted(len(encode(t)) for t in ["ab c" * 100, "ab c" * 100, "x y" * 90])


def test_personal_data_patterns(spark):
    # Made-up addresses and numbers, many of them deliberately broken.
    texts = ["a@b.c_d@e.f, x@y", "mail é ann.lee@mail.example.org.", "1.2.3.4.5.6.7.8 256.1.1.1 0255.1.1.1", "4111 1111 1111 1111 and 4111-1111-1111-1112",
             "+1 (974) 555-3436 +12 +1" + "2" * 30, "4" * 40 + " 1 2 3", "a" * 5000 + "@", None, "", "x@" + "b." * 3000 + "c", "9 " * 4000]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c in "0123456789"]
        luhn = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in value.split(".")),
                "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal.find_personal_data(df, None).collect():
        for kind, pattern in patterns.items():
            want = [(m.start(), m.end()) for m in re.finditer(pattern, texts[row.doc_id] or "") if valid(kind, m.group())]
            assert [(s.start, s.end) for s in row[kind]] == want, (row.doc_id, kind)


def test_verdicts_depend_neither_on_order_nor_on_tasks(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "en", "s", 100, int(c), int(s), 0, 0) for i, (c, s) in enumerate(zip(rng.lognormal(6, 0.3, 20_000), rng.integers(0, 40, 20_000), strict=True))]
    measures = spark.createDataFrame(rows, "doc_id long, lang string, source string, " + ", ".join(f"{m} long" for m in quality.MEASURES))
    rejected = [{r.doc_id for r in quality.judge(m).where("NOT kept").collect()} for m in (measures, measures.repartition(7), measures.orderBy("word_chars"))]
    assert rejected[0] and rejected[0] == rejected[1] == rejected[2]


def test_personal_data_beyond_the_patterns(spark):
    # Made-up addresses and numbers that no fixed pattern matches, then text that only looks like them.
    found = ["ann.lee(at)mail.org", "ann.lee[at]mail.org", "ann.lee (at) mail.org", "(974) 555-3436", "0171 5553436"]
    clean = ["2021-03-14", "home (at) noon", "12.500.000"]
    docs = spark.createDataFrame([(i, f"please call {t} now") for i, t in enumerate(found + clean)], "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.end) for s in r.added] for r in personal.find_personal_data(docs, personal.train_span_model(spark)).collect()}
    assert got == {i: [(12, 12 + len(t))] if t in found else [] for i, t in enumerate(found + clean)}


def test_written_out_addresses_are_proposed(spark):
    # Made-up addresses.
    texts = ["ann.lee(at)mail.org", "ann.lee[at]mail.org", "ann.lee (at) mail.org"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", personal._loose_spans(F.col("text")).alias("found"))
    assert {r.text: [s.value for s in r.found] for r in rows.collect()} == {t: [t] for t in texts}


def test_boilerplate_lines(spark):
    head = "Posted by user{} on day {} in the news section"
    rows = [(i, f"{' '.join(chr(97 + i) * n for n in range(1, 9))}\n{head.format(i, i * 7)}\nok", "x") for i in range(5)]
    rows += [(9, None, "x"), (10, "", "x"), (11, "Posted by user3 on day", "x")]
    out = templates.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, dropped_by string"))
    got = {r.doc_id: (r.text, r.n_dropped_lines) for r in out.collect()}
    assert got[0] == (rows[0][1], 0)
    assert all(head.format(i, i * 7) not in got[i][0] and got[i][1] == 1 and got[i][0].endswith("\nok") for i in range(1, 5))
    assert got[9] == (None, 0) and got[10] == ("", 0) and got[11] == ("Posted by user3 on day", 0)
    assert templates.drop_repeated_lines(empty(spark)).count() == 0


def test_documents_that_repeat_others_go(spark):
    shared = "this long line stands in several documents and says nothing new about any of them"
    rows = [(1, f"{shared}\nown"), (2, f"{shared}\nown"), (3, shared), (4, f"{shared}\n{'words of its own ' * 9}"), (5, None), (6, ""), (7, "short")]
    out = {r.doc_id: r.text for r in templates.keep_own_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: rows[0][1], 4: "words of its own " * 9, 5: None, 6: "", 7: "short"}
    assert templates.keep_own_text(empty(spark)).count() == 0


def test_long_passages_go_from_the_second_document_on(spark):
    passage = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(51))
    rows = [(i, f"{passage if i < 2 else passage[5:]}\nAll rights reserved.\n}}\nown {i}") for i in range(4)]
    few = {r.doc_id: r.text for r in templates.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert few == dict(rows) | {1: "All rights reserved.\n}\nown 1"}
    rows += [(i, f"All rights reserved.\n}}\nown {i}") for i in range(4, 12)]
    many = {r.doc_id: r.text for r in templates.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert many[0] == rows[0][1] and many[1] == "}\nown 1" and many[11] == "}\nown 11"


def test_lines_of_common_words_are_no_template(spark):
    common = ["We sell the red cars there now", "We sell the big bikes there now", "We sell the big cars here now"]
    rows = [(i, common[i // 3]) for i in range(9)] + [(9, "We sell the red bikes here today")]
    out = {r.doc_id: r.text for r in templates.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[9] == rows[9][1] and [i for i in range(9) if out[i]] == [0, 3, 6]


def test_short_posts_under_shared_text_stay(spark):
    shared = "\n".join(f"{' '.join(chr(97 + i) * n for n in range(1, 12))} clause" for i in range(6))
    rows = [(1, f"{shared}\nsome first post"), (2, f"{shared}\nanother post that nobody else has written so far"), (3, shared), (4, f"{shared}\nmy own answer to the first of these posts")]
    out = {r.doc_id: r.text for r in templates.keep_own_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: rows[0][1], 2: "another post that nobody else has written so far", 4: "my own answer to the first of these posts"}


def test_mixing_reaches_the_targets(spark):
    # Made-up texts whose words give their domain away.
    words = {"good": "river stone tree", "plain": "buy now cheap", "toxic": "stupid fool idiot"}
    names = ["good"] * 6 + ["plain"] * 3 + ["toxic"]
    rows = [(i, f"{words[names[i % 10]]} {i}") for i in range(600)] + [(1000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 300").select(F.col("doc_id").alias("_doc"), F.element_at(F.array(*[F.lit(n) for n in names]), (F.col("doc_id") % 10 + 1).cast("int")).alias("domain"))
    mixed = mixing.mix_domains(docs, labels, {"good": 0.8, "plain": 0.2, "toxic": 0.0}, growth=1.0).cache()
    totals = np.array(mixed.agg(*[F.sum(F.col("n_tokens") * F.col("posterior")[d] * F.col("rate")) for d in range(3)]).first())
    assert np.abs(totals / totals.sum() - [0.8, 0.2, 0.0]).max() < 0.02
    assert mixed.where("rate < 0").count() == 0 and mixed.count() == 601
    held_out = mixed.where("doc_id BETWEEN 300 AND 599 AND posterior[0] > 0.5").select((F.col("doc_id") % 10 < 6).alias("right"))
    assert held_out.where("right").count() >= 0.95 * 180
    assert {r.rate for r in mixing.mix_domains(docs, labels.limit(0), {"good": 1.0}).collect()} == {1.0}
    unlabelled = mixing.mix_domains(docs, labels.where("domain <> 'good'"), {"good": 0.8, "plain": 0.1, "toxic": 0.1})
    assert {(r.rate, r.n_tokens) for r in unlabelled.where("doc_id > 500").collect()} == {(1.0, 4), (1.0, 0)}
