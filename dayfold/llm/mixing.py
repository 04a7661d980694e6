"""Mixing documents so that domains reach target shares of the tokens.

A document needn't belong to one domain: a classifier trained on labelled
documents gives its probability of each.  Every document gets a rate, the
number of times it is to be seen.  Least squares picks nonnegative rates whose
expected tokens of each domain match the targets, with a slight pull toward a
rate of 1.  They are found by projected gradient steps.  All rates follow from
one number per domain, so a step is a single aggregation over narrow rows.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.llm.sampling import about
from dayfold.session import cut_lineage
from dayfold.sources.tables import read_table

#: Shares of the tokens: good text, plain text of low quality, toxic text.
TARGETS = {"good": 0.9, "plain": 0.09, "toxic": 0.01}


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of labelled documents; rows without a label are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "plain")
    return labels.select(F.col("doc_id").alias("_doc"), domain.alias("domain")).where("domain IS NOT NULL AND _doc IS NOT NULL")


def _words() -> Column:
    return F.filter(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[\s\p{Punct}]+"), lambda w: w != "")


def _word_counts(docs: DataFrame, features: int) -> DataFrame:
    """Add ``n_tokens``, the number of words, and their hashed presence as ``_features``."""
    hashed = HashingTF(inputCol="_words", outputCol="_features", numFeatures=features, binary=True)
    return hashed.transform(docs.withColumn("_words", _words())).withColumn("n_tokens", F.size("_words").cast("long"))


def train_domains(docs: DataFrame, domains: DataFrame, names: list[str], max_rows: int = 10_000,
                  features: int = 1 << 14) -> LogisticRegressionModel | None:
    """Fit the classifier on about ``max_rows`` labelled documents, or all if there are fewer.

    None if fewer than two domains have a labelled document, or the first has none.
    """
    chosen = about(cut_lineage(domains.distinct()), max_rows, "_doc")
    label = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("domain")) - 1
    rows = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_doc")).withColumn("label", label.cast("double"))
    rows = cut_lineage(_word_counts(rows, features).select("_features", "label"))
    found = {r["label"] for r in rows.select("label").distinct().collect()}
    if len(found) < 2 or 0.0 not in found:
        return None
    return LogisticRegression(featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw",
                              predictionCol="_prediction", family="multinomial", regParam=0.01, maxIter=40).fit(rows)


def _rate(steps: np.ndarray, most: float) -> Column:
    """The rate of a document: 1 and its share in the steps taken for each domain, projected to 0 to ``most``."""
    moved = sum((F.col("posterior")[d] * float(x) for d, x in enumerate(steps)), F.lit(1.0))
    return F.least(F.greatest(moved, F.lit(0.0)), F.lit(most))


def fit_rates(rows: DataFrame, targets: np.ndarray, growth: float, most: float, pull: float = 1e-3,
              tolerance: float = 1e-4, max_steps: int = 40) -> np.ndarray:
    """Steps for :func:`_rate`: expected tokens of domain d are ``growth`` times its targeted share.

    ``rows`` has ``n_tokens`` and ``posterior``.  The first target's domain
    sets the scale: it is to have ``growth`` times its present tokens.  At the
    least-squares solution each domain's step is its missing share of tokens
    over ``pull``, so a target that the documents can't reach stays a bounded
    wish.  Gradients are scaled by the curvature, and halved if they overshoot.
    """
    n, p, tokens = len(targets), F.col("posterior"), F.col("n_tokens")
    present = np.array([float(x or 0) for x in rows.agg(*[F.sum(tokens * p[d]) for d in range(n)]).first()])
    total = max(present.sum(), 1.0)
    wanted = growth * present[0] * targets / targets[0]

    def gradient(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rate = _rate(steps, most)
        free = (rate > 0) & (rate < most)
        curve = [F.sum(F.when(free, tokens * p[i] * p[j]).otherwise(0.0)) for i in range(n) for j in range(i, n)]
        row = np.array([float(x or 0) for x in rows.agg(*[F.sum(tokens * p[d] * rate) for d in range(n)], *curve).first()])
        scale = np.zeros((n, n))
        scale[np.triu_indices(n)] = row[n:] / total
        return (wanted - row[:n]) / total - pull * steps, scale + np.triu(scale, 1).T + pull * np.eye(n)

    steps = np.zeros(n)
    missing, scale = gradient(steps)
    for _ in range(max_steps):
        if np.abs(missing).max() <= tolerance:
            break
        move = np.linalg.solve(scale, missing)
        for _ in range(8):
            then, scale_then = gradient(steps + move)
            if np.linalg.norm(then) < np.linalg.norm(missing):
                break
            move = move / 2
        else:
            break
        steps, missing, scale = steps + move, then, scale_then
    return steps


def rate_documents(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float], growth: float = 1.2,
                   most: float = 3.0) -> DataFrame | None:
    """(_doc, n_tokens, posterior, rate, copies) of each doc_id; None without labels to learn from.

    Of rows that share a doc_id, the text with the most words counts.
    """
    names, shares = list(targets), np.array(list(targets.values()), float)
    model = train_domains(docs, labels, names)
    if model is None:
        return None
    scored = model.transform(_word_counts(docs.select("doc_id", "text"), model.numFeatures))
    posterior = vector_to_array("_probability")
    full = F.concat(posterior, F.array_repeat(F.lit(0.0), len(names) - model.numClasses))
    rows = cut_lineage(scored.select(F.col("doc_id").alias("_doc"), "n_tokens", full.alias("posterior")).groupBy("_doc").agg(
        F.max(F.struct("n_tokens", "posterior")).alias("x")).select("_doc", "x.*"))
    steps = fit_rates(rows, shares, growth, most)
    part = F.pmod(F.xxhash64("_doc", F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    return rows.withColumn("rate", _rate(steps, most)).withColumn("copies", F.floor(F.col("rate") + part).cast("int"))


def mix_domains(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float], growth: float = 1.2,
                most: float = 3.0) -> DataFrame:
    """``docs`` with ``n_tokens``, ``posterior``, ``rate`` and ``copies``, in place of any columns of these names.

    ``posterior`` has the probability of each domain of ``targets``, in their
    order.  ``copies`` is the rate rounded up or down by a hash of the
    document's id, so that copies add up to the rates.  The first domain grows
    by ``growth``, which leaves its documents with a rate of 1 or more; no rate
    is above ``most``, so rare domains aren't repeated endlessly.  A NULL or
    empty text has no tokens.  Rows that share a doc_id all get the values of
    the one with the most words.  Without labels of the first domain and
    another one, all rates are 1.
    """
    rated = rate_documents(docs, labels, targets, growth, most)
    if rated is None:
        extra = {"n_tokens": F.size(_words()).cast("long"), "posterior": F.array(*[F.lit(1.0 / len(targets))] * len(targets)),
                 "rate": F.lit(1.0), "copies": F.lit(1)}
        return docs.withColumns(extra)
    own = docs.drop(*[c for c in rated.columns if c != "_doc"])
    return own.join(rated, own["doc_id"].eqNullSafe(rated["_doc"])).drop(rated["_doc"])


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is to be seen for the target shares of good, plain and toxic text."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return mix_domains(docs.select("doc_id", "text", "source"), label_domains(labels), TARGETS).drop("text")


def repeat_to_targets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` unchanged, each as many times as its rate asks for."""
    rated = rate_documents(docs, label_domains(labels), TARGETS)
    if rated is None:
        return docs
    # As one value, a document's columns can't clash with others.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    seen = rows.join(rated.select("_doc", "copies").where("copies > 0"), F.col("row.doc_id").eqNullSafe(F.col("_doc")))
    return seen.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")
