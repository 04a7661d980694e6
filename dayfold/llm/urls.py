"""Allowing or blocking pages by their url: rules first, a trained model for the rest.

The model is a logistic regression on hashed character trigrams of host and
path.  It learns from a small table of labelled urls; without one, from urls
that the rules decide, so that it carries their verdicts over to similar hosts
and paths that no rule names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.llm.sampling import about
from dayfold.session import cut_lineage
from dayfold.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, and paths with a prefix."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith(f".{self.host}")
        return host & F.col("path").startswith(self.path)


RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def url_parts(rows: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty without ``://`` or url."""
    url, pattern = F.coalesce(F.col("url").cast("string"), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return rows.withColumns({
        "host": F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER),
        "path": F.regexp_extract(url, pattern, 2),
    })


def apply_rules(rows: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Add ``rule`` and ``ruled``: the text and verdict of the longest rule that fits, or NULL."""
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.text)):
        rule = F.when(r.fits(), r.text).otherwise(rule)
        ruled = F.when(r.fits(), r.verdict).otherwise(ruled)
    return rows.withColumns({"rule": rule, "ruled": ruled})


def _features(rows: DataFrame) -> DataFrame:
    return rows.withColumns({f"_{c}": F.split(F.concat(F.lit("^"), c, F.lit("$")), "") for c in ("host", "path")})


def train_url_model(labelled: DataFrame, max_rows: int = 20_000, features: int = 1 << 13) -> PipelineModel | str:
    """Fit the model on rows of ``host``, ``path`` and ``verdict``.

    About ``max_rows`` rows are used, or all if there are fewer.  If they hold a
    single verdict, it is returned instead; if there are none, "allow".
    """
    sample = labelled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("label"))
    sample = cut_lineage(about(sample, max_rows, "host", "path"))
    found = [r["label"] for r in sample.select("label").distinct().collect()]
    if len(found) < 2:
        return "block" if found == [1.0] else "allow"
    steps = [
        *[NGram(n=3, inputCol=f"_{c}", outputCol=f"_{c}_grams") for c in ("host", "path")],
        *[HashingTF(numFeatures=features, inputCol=f"_{c}_grams", outputCol=f"_{c}_counts") for c in ("host", "path")],
        VectorAssembler(inputCols=["_host_counts", "_path_counts"], outputCol="_features"),
        LogisticRegression(featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw",
                           predictionCol="_prediction", regParam=0.001, maxIter=50),
    ]
    return Pipeline(stages=steps).fit(_features(sample))


def judge_urls(pages: DataFrame, rules: list[UrlRule], labelled: DataFrame | None = None,
               threshold: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_score) for every page.

    ``labelled`` has ``url`` and ``verdict`` ("allow" or "block").  A page is
    blocked by the model from a score of ``threshold`` on.
    """
    ruled = apply_rules(url_parts(pages.select("page_id", "url")), rules)
    known = ruled.where("ruled IS NOT NULL").withColumn("verdict", F.col("ruled"))
    model = train_url_model(known if labelled is None else url_parts(labelled))
    if isinstance(model, str):
        scored = ruled.withColumn("block_score", F.lit(float(model == "block")))
    else:
        scored = model.transform(_features(ruled)).withColumn("block_score", vector_to_array("_probability")[1])
    learned = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every crawled page."""
    return judge_urls(read_table(spark, folder, "pages"), RULES)
