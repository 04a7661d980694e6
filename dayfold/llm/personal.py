"""Finding personal data in texts: exact patterns, and look-alikes that a model accepts.

The patterns of e-mail addresses, IP addresses, card and phone numbers always
count.  Around them, loose generators propose any text that could be meant as
one of these; proposals may overlap.  Boosted trees score each proposal by its
format and surroundings.  They learn from labelled examples, among them forms
that no pattern matches, and the threshold is set on examples held back from
training.  Everything runs as column expressions, the
trees included, so a text is never moved or split into rows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.llm.examples import labelled_texts
from dayfold.session import cut_lineage
from dayfold.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
_SPAN = "start:int,end:int,value:string,before:string,after:string"

# Possessive quantifiers keep matching linear on long runs; where they could change which text
# matches, a lookbehind lets a match begin only where a run does, or right after the last match.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LOOSE = {
    "address": r"(?:[^\s@,;<>\"(\[]++|[(\[](?!at[)\]]))++(?:@|\x20{0,2}+(?:\(at\)|\[at\])\x20{0,2}+)[^\s@,;<>\"]*[\p{L}\p{N}]",
    "number": r"[+(]?[0-9](?:[\x20().\x2d/]{0,2}+[0-9]){6,}+",
}
_CUES = r"(?i)(mail|contact|phone|tel|call|fax|card|visa|host|addr|ip)\W*$"
_DATE = r"^((19|20)[0-9]{2}[-/.]?[01]?[0-9]|[0-3]?[0-9][-/.][0-3]?[0-9][-/.](19|20)[0-9]{2}|(19|20)[0-9]{2}[-/](19|20)[0-9]{2}$)"


#: Matches that are put together at a time: each copies those before it in its block.
_BLOCK = 256


def match_spans(text: Column, pattern: str, only_if: Column) -> Column:
    """All matches as structs of start, end (code points), value and the text just around."""
    empty = F.array().cast(f"array<struct<{_SPAN}>>")
    pieces, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    around = F.arrays_zip(F.slice(pieces, 1, F.size(values)).alias("gap"), values.alias("value"),
                          F.slice(pieces, 2, F.size(values)).alias("next"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"),
                        F.right(x["gap"], F.lit(16)).alias("before"), F.left(x["next"], F.lit(1)).alias("after"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(span)).alias("out"))

    def block(done: Column, x: Column) -> Column:
        own = F.aggregate(x, F.struct(done["at"].alias("at"), empty.alias("out")), step)
        return F.struct(own["at"].alias("at"), F.concat(done["out"], F.array(own["out"])).alias("out"))

    def in_blocks(x: Column) -> Column:
        begins = F.sequence(F.lit(1), F.greatest(F.size(x), F.lit(1)), F.lit(_BLOCK))
        return F.transform(begins, lambda i: F.slice(x, i, F.lit(_BLOCK)))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<struct<{_SPAN}>>>").alias("out"))
    blocks = F.get(F.transform(F.array(around), in_blocks), F.lit(0))  # as the variable of a function, it is computed once
    found = F.aggregate(blocks, nothing, block, lambda done: F.flatten(done["out"]))
    return F.when(only_if, found).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_ip(value: Column) -> Column:
    def fits(part: Column) -> Column:
        size = F.length(F.ltrim(part, F.lit("0")))
        return (size < 3) | (size == 3) & F.ltrim(part, F.lit("0")).between("100", "255")

    return F.forall(F.split(value, r"\."), fits)


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0),
        lambda sum_, i: sum_ + F.element_at(
            F.array(*[F.lit(x) for x in [*range(10), 0, 2, 4, 6, 8, 1, 3, 5, 7, 9]]),
            F.substring(digits, i, F.lit(1)).cast("int") + F.when(i % 2 == 0, 11).otherwise(1)))
    return total % 10 == 0


def _base_spans(text: Column) -> dict[str, Column]:
    number = text.rlike("[0-9]")
    has = {"email": F.contains(text, F.lit("@")), "ip": number, "card": number, "phone": F.contains(text, F.lit("+"))}
    spans = {k: match_spans(text, _PATTERNS[k], has[k]) for k in KINDS}
    return spans | {
        "ip": F.filter(spans["ip"], lambda s: _valid_ip(s["value"])),
        "card": F.filter(spans["card"], lambda s: _luhn(s["value"])),
        "phone": F.filter(spans["phone"], lambda s: F.length(_digits(s["value"])).between(8, 15)),
    }


def _loose_spans(text: Column) -> Column:
    hints = {"address": text.rlike(r"@|\(at\)|\[at\]"), "number": text.rlike("[0-9]")}
    return F.concat(*[match_spans(text, _LOOSE[k], hints[k]) for k in _LOOSE])


def _count(value: Column, chars: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{chars}]", "")).cast("double")


def _span_features(s: Column) -> list[Column]:
    """Format and surroundings of a proposal."""
    value = s["value"]
    return [
        F.length(value).cast("double"), _count(value, "0-9"), _count(value, "."), _count(value, r"\x20"),
        _count(value, r"\x2d/"), _count(value, "()"), _count(value, "+"), _count(value, "@"), _count(value, "A-Za-z"),
        F.length(F.regexp_extract(value, "^[0-9]+", 0)).cast("double"),
        s["before"].rlike(r"[\p{L}\p{N}]$").cast("double"), s["after"].rlike(r"[\p{L}\p{N}]").cast("double"),
        s["before"].rlike(_CUES).cast("double"), value.rlike(_DATE).cast("double"), value.rlike(r"^\(?0[0-9]").cast("double"),
        value.rlike(r"(@|[)\]]\x20*)[^@\x20]+\.\p{L}{2,}").cast("double"),
    ]


def _kind_of(s: Column) -> Column:
    """What a proposal would be, by its format."""
    digits = F.length(_digits(s["value"]))
    return (F.when(s["value"].rlike(r"@|\(at\)|\[at\]"), "email").when(s["value"].rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip")
            .when(digits >= 16, "card").otherwise("phone"))


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as nested lists: [feature, threshold, left, right] or a value; with weights and a threshold."""

    trees: list[tuple[float, list | float]]
    threshold: float

    def score(self, s: Column) -> Column:
        features = _span_features(s)

        def value(node: list | float) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, at, left, right = node
            return F.when(features[feature] <= at, value(left)).otherwise(value(right))

        margin = sum((F.lit(weight) * value(tree) for weight, tree in self.trees), F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))


def _tree(node) -> list | float:
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return [split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())]


def _as_trees(model: GBTClassificationModel) -> list[tuple[float, list | float]]:
    return [(w, _tree(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees, strict=True)]


def train_span_model(spark: SparkSession, precision: float = 0.98) -> SpanModel | None:
    """Fit the trees on the proposals in the labelled examples.

    The threshold is the lowest at which at least ``precision`` of the accepted
    ones are personal data, by trees that never saw their forms: a third of the
    forms is held back from them.  Then all forms are learnt.  None if no
    threshold is precise enough.
    """
    examples = json.dumps([{"text": t, "label": float(personal), "form": form} for t, personal, form in labelled_texts()])
    texts = spark.range(1).select(F.inline(F.from_json(F.lit(examples), "array<struct<text:string,label:double,form:int>>")))
    spans = texts.select("form", "label", F.explode(_loose_spans(F.col("text"))).alias("s"))
    features = _span_features(F.col("s"))
    rows = cut_lineage(spans.select("form", "s", "label", *[f.alias(f"f{i}") for i, f in enumerate(features)]))
    vectors = VectorAssembler(inputCols=[f"f{i}" for i in range(len(features))], outputCol="features").transform(rows)

    def fitted(to: DataFrame) -> list[tuple[float, list | float]]:
        return _as_trees(GBTClassifier(maxIter=12, maxDepth=4, seed=7).fit(to.select("features", "label")))

    trial = SpanModel(fitted(vectors.where("form % 3 > 0")), 1.0)
    scored = rows.where("form % 3 = 0").select((F.floor(trial.score(F.col("s")) * 50) / 50).alias("score"), "label")
    steps = scored.groupBy("score").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("all")).collect()
    right, total, threshold = 0.0, 0, None
    for row in sorted(steps, key=lambda r: -r["score"]):
        right, total = right + row["right"], total + row["all"]
        if right < precision * total:
            break
        threshold = float(row["score"])
    return threshold and SpanModel(fitted(vectors), threshold)


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """(doc_id, email, ip, card, phone, added) for every row: arrays of spans.

    Spans have a start and an exclusive end in code points.  ``added`` are the
    proposals that the model accepts and that aren't exactly a pattern's span;
    they also carry their kind.  A NULL or empty text has no spans.
    """
    text = F.col("text")
    found = docs.select("doc_id", F.coalesce(text.cast("string"), F.lit("")).alias("text")).select(
        "doc_id", *[s.alias(k) for k, s in _base_spans(text).items()],
        (_loose_spans(text) if model else F.array().cast(f"array<struct<{_SPAN}>>")).alias("loose"))
    known = F.concat(*KINDS)
    accepted = F.filter("loose", lambda s: (model.score(s) >= model.threshold) & ~F.exists(
        known, lambda b: (b["start"] == s["start"]) & (b["end"] == s["end"]))) if model else F.col("loose")

    def short(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["end"].alias("end"))

    return found.select(
        "doc_id", *[F.transform(k, short).alias(k) for k in KINDS],
        F.transform(accepted, lambda s: F.struct(_kind_of(s).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("added"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the patterns' spans, their digest, and all spans as text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_span_model(spark))

    def numbered(spans: Column, kind: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(kind.alias("k"), s["start"].alias("s"), s["end"].alias("e")))

    def written(spans: Column) -> Column:
        name = F.array(*[F.lit(k) for k in KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name[s["k"]], s["s"].cast("string"), s["e"].cast("string"))), ",")

    base = F.concat(*[numbered(F.col(k), F.lit(i)) for i, k in enumerate(KINDS)])
    added = F.transform("added", lambda s: F.struct(
        (F.array_position(F.array(*[F.lit(k) for k in KINDS]), s["kind"]) - 1).cast("int").alias("k"), s["start"].alias("s"), s["end"].alias("e")))
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS], F.sha2(written(base), 256).alias("base_sha256"),
        written(F.array_sort(F.concat(base, added))).alias("spans"),
    )
