"""Empty tables, and extra columns whose names the operators use themselves."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dayfold.llm import bpe, jaccard, mixing, personal, quality, suffixes, templates, topk, urls

TARGETS = {"good": 0.9, "plain": 0.09, "toxic": 0.01}
#: Names of columns that the operators add or use on their way.
NAMES = ["n_tokens", "posterior", "rate", "copies", "_copy", "_doc", "label", "features", "x", "part", "ids", "id", "added",
         "email", "kept", "n_words", "host", "path", "verdict", "rule", "component_id", "n", "n_bytes", "domain", "_probability"]


def documents(spark, rows: int):
    # Texts made up for the test.
    texts = [(i, f"{'river stone tree' if i % 2 else 'buy now cheap'} and some more words {i}", "en", "web") for i in range(rows)]
    return spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")


def crowded(df):
    return df.withColumns({name: F.lit("own") for name in NAMES})


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


def labels(spark, rows: int):
    return spark.createDataFrame([(i, i % 2, 0) for i in range(rows)], "doc_id long, quality int, toxic int")


def test_empty_tables(spark, ranks):
    none = documents(spark, 0)
    assert bpe.decode_documents(bpe.encode_documents(none, ranks), ranks).count() == 0
    assert personal.find_personal_data(none, None).count() == 0
    for known in (0, 20):
        assert mixing.mix_domains(none, mixing.label_domains(labels(spark, known)), TARGETS).count() == 0
        assert mixing.repeat_to_targets(none, labels(spark, known)).count() == 0
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), urls.RULES).count() == 0


OPERATORS = {
    "passages": lambda docs, ranks: suffixes.remove_repeated_passages(docs).select("doc_id", "n_removed"),
    "personal data": lambda docs, ranks: personal.find_personal_data(docs, None).select("doc_id", "email"),
    "near duplicates": lambda docs, ranks: jaccard.similar_groups(docs),
    "one of each group": lambda docs, ranks: jaccard.keep_one_of_each_group(docs).select("doc_id", "text"),
    "own text": lambda docs, ranks: templates.keep_own_text(docs).select("doc_id", "text"),
    "good documents": lambda docs, ranks: quality.keep_good_documents(docs).select("doc_id", "text"),
    "token ids": lambda docs, ranks: bpe.encode_documents(docs, ranks, 30, 10),
    "rates": lambda docs, ranks: mixing.mix_domains(docs, mixing.label_domains(labels(docs.sparkSession, 20)), TARGETS).select("doc_id", "n_tokens", F.round("rate", 6)),
    "repeats": lambda docs, ranks: mixing.repeat_to_targets(docs, labels(docs.sparkSession, 20)).select("doc_id", "text"),
    "rates without labels": lambda docs, ranks: mixing.mix_domains(docs, mixing.label_domains(labels(docs.sparkSession, 0)), TARGETS).select("doc_id", "copies"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_clashing_columns_change_nothing(spark, ranks, name):
    docs = documents(spark, 30).coalesce(1)
    plain, crowd = (sorted(map(str, OPERATORS[name](d, ranks).collect())) for d in (docs, crowded(docs)))
    assert plain == crowd


def test_repeated_documents_keep_their_columns(spark):
    docs = crowded(documents(spark, 30))
    out = mixing.repeat_to_targets(docs, labels(spark, 20))
    assert out.columns == docs.columns
    assert {r[name] for r in out.collect() for name in NAMES} == {"own"}


def test_rows_of_one_id_share_a_rate(spark):
    docs = documents(spark, 30).unionByName(documents(spark, 1).withColumn("text", F.lit("buy")))
    mixed = mixing.mix_domains(docs, mixing.label_domains(labels(spark, 20)), TARGETS).where("doc_id = 0").collect()
    assert len(mixed) == 2 and len({(r.n_tokens, r.rate, r.copies) for r in mixed}) == 1 and mixed[0].n_tokens == 8


def test_clashing_columns_of_urls_and_vectors(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x"), (2, "http://b.net/es/"), (3, None)], "page_id long, url string")
    plain, crowd = (sorted(map(str, urls.judge_urls(p, urls.RULES).collect())) for p in (pages, crowded(pages)))
    assert plain == crowd
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [3.0])], "vec_id long, embedding array<double>")
    whole = topk.whole_vectors(crowded(vectors))
    assert topk.top_products(whole, whole.where("vec_id = 0")).count() == 2
