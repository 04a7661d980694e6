"""Landed export members: JSON envelopes ``{"meta": {...}, "results": [records]}``.

Members arrive as rows (one archive member each) with their text body.  A
body is *readable* when it parses as one JSON object; compact and indented
documents both qualify.  Readable bodies are parsed with an explicit record
schema (no inference pass, absent fields become NULL); unreadable ones are
split off for quarantine instead of failing the load.  Directory members
(names ending in ``/``) are neither loaded nor reported.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayfold.sources.sinks import read_parquet_or_none

SHORTAGE_RECORD = T.StructType(
    [
        T.StructField("drug_name", T.StringType()),
        T.StructField("ndc", T.StringType()),
        T.StructField("manufacturer_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("shortage_reason", T.StringType()),
        T.StructField("related_treatments", T.ArrayType(T.StringType())),
        T.StructField("first_reported_date", T.StringType()),
        T.StructField("estimated_resolution_date", T.StringType()),
        T.StructField("actual_resolution_date", T.StringType()),
    ]
)

INGREDIENT = T.StructType([T.StructField("name", T.StringType()), T.StructField("strength", T.StringType())])

APPLICATION_RECORD = T.StructType(
    [
        T.StructField("application_number", T.StringType()),
        T.StructField("sponsor_name", T.StringType()),
        T.StructField(
            "labeling",
            T.StructType(
                [
                    T.StructField("brand_name", T.ArrayType(T.StringType())),
                    T.StructField("generic_name", T.ArrayType(T.StringType())),
                    T.StructField("manufacturer_name", T.ArrayType(T.StringType())),
                ]
            ),
        ),
        T.StructField(
            "products",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("product_number", T.StringType()),
                        T.StructField("dosage_form", T.StringType()),
                        T.StructField("marketing_status", T.StringType()),
                        T.StructField("active_ingredients", T.ArrayType(INGREDIENT)),
                    ]
                )
            ),
        ),
        T.StructField(
            "submissions",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("submission_type", T.StringType()),
                        T.StructField("submission_number", T.StringType()),
                        T.StructField("submission_status", T.StringType()),
                        T.StructField("submission_status_date", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

META = T.StructType(
    [
        T.StructField("disclaimer", T.StringType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField(
            "results",
            T.StructType(
                [
                    T.StructField("skip", T.LongType()),
                    T.StructField("limit", T.LongType()),
                    T.StructField("total", T.LongType()),
                ]
            ),
        ),
    ]
)


def envelope_schema(record: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("meta", META), T.StructField("results", T.ArrayType(record))])


def union_record(*records: T.StructType) -> T.StructType:
    """A record schema holding every field of the given record schemas (first wins on clashes)."""
    fields: dict[str, T.StructField] = {}
    for rec in records:
        for f in rec.fields:
            fields.setdefault(f.name, f)
    return T.StructType(list(fields.values()))


ANY_RECORD = union_record(SHORTAGE_RECORD, APPLICATION_RECORD)

DATASET_RECORDS = {"shortages": SHORTAGE_RECORD, "applications": APPLICATION_RECORD}


def is_directory(member: str | Column = "member") -> Column:
    m = F.col(member) if isinstance(member, str) else member
    return m.endswith("/")


def _parsed(body: str | Column, kind: T.StructType | str) -> Column:
    """The one JSON object that a body holds, or NULL for anything else.

    Parsing the body as the only element of an array shows text after the
    object, and a second object, which a plain parse would pass over.
    """
    b = F.col(body) if isinstance(body, str) else body
    name = kind if isinstance(kind, str) else kind.simpleString()
    found = F.from_json(F.concat(F.lit("["), b, F.lit("]")), f"array<{name}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(found) == 1, F.get(found, 0))


def is_readable(body: str | Column = "body") -> Column:
    """True when the text parses as exactly one JSON object; NULL or other text gives false."""
    return _parsed(body, "struct<results:string>").isNotNull()


def files(landed: DataFrame) -> DataFrame:
    """Landed rows that are files (directory members dropped)."""
    return landed.where(~is_directory("member"))


def readable(landed: DataFrame) -> DataFrame:
    return files(landed).where(is_readable("body"))


def unreadable(landed: DataFrame) -> DataFrame:
    """File members whose body is NULL, not JSON, or JSON but not an object."""
    return files(landed).where(~is_readable("body"))


def parse_envelopes(landed: DataFrame, record: T.StructType) -> DataFrame:
    """Readable members with their parsed envelope in column ``envelope``."""
    return readable(landed).withColumn("envelope", _parsed("body", envelope_schema(record)))


def explode_records(parsed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per element of ``envelope.results`` with its 0-based ``record_index``.

    Empty or missing arrays give no row; with ``keep_empty`` they give one
    row whose index and record are NULL.
    """
    gen = F.posexplode_outer if keep_empty else F.posexplode
    cols = [c for c in parsed.columns if c != "envelope"]
    return parsed.select(*cols, gen("envelope.results").alias("record_index", "record")).withColumn(
        "record_index", F.col("record_index").cast("int")
    )


def records(landed: DataFrame, dataset: str, keep_empty: bool = False) -> DataFrame:
    """Records of one dataset's readable envelopes, one row each."""
    subset = landed.where(F.col("dataset") == F.lit(dataset))
    return explode_records(parse_envelopes(subset, DATASET_RECORDS[dataset]), keep_empty)


def record_count(body: str | Column = "body") -> Column:
    """Number of ``results`` elements of a readable body (0 when empty or missing).

    Only the array is located and counted; the records are not converted.
    """
    b = F.col(body) if isinstance(body, str) else body
    return F.coalesce(F.json_array_length(F.get_json_object(b, "$.results")), F.lit(0))


def read_documents(spark: SparkSession, path: str, glob: str = "*.json", recursive: bool = True) -> DataFrame:
    """Every file below ``path`` matching ``glob`` as one row: ``member`` (its path) and ``body``.

    Each file is read whole, as a JSON document is one unit; ``_metadata``
    supplies the path because recursive lookup drops partition columns.
    """
    return (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", str(recursive).lower())
        .text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("member"), F.col("value").alias("body"))
    )


def read_envelope_files(spark: SparkSession, path: str, record: T.StructType, glob: str = "*.json",
                        recursive: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read JSON envelope files below ``path``: (records, unreadable files).

    Readability and parsing follow the landed-member rules: a file that is not
    one JSON object is reported by name instead of failing the load, and the
    explicit record schema turns absent fields into NULL.
    """
    docs = read_documents(spark, path, glob, recursive)
    records = explode_records(parse_envelopes(docs, record)).withColumnRenamed("member", "file_path").drop("body")
    bad = unreadable(docs).select(F.col("member").alias("file_path"))
    return records, bad


def load_and_quarantine(landed: DataFrame, loaded_root: str, quarantine_root: str) -> tuple[str, str]:
    """Load readable envelopes' records and quarantine unreadable members, in one run.

    Readable records of every dataset are written partitioned by dataset and
    export date, flattened by the common record schema; unreadable members
    are written with their names and bodies for inspection.  Both writes are
    submitted together.  Files that an earlier run stored, by ``file_id``, are
    passed over, and what it stored stays.  Returns the two paths.
    """
    ids = T.StructType([T.StructField("file_id", T.LongType())])
    for root in (loaded_root, quarantine_root):
        stored = read_parquet_or_none(landed.sparkSession, root, ids)
        if stored is not None:
            landed = landed.join(stored.select("file_id").distinct(), "file_id", "left_anti")
    records = explode_records(
        parse_envelopes(landed, ANY_RECORD).select("file_id", "dataset", "export_date", "member", "envelope")
    )
    quarantined = unreadable(landed).select("file_id", "dataset", "export_date", "archive", "member", "body",
                                            "landed_at")
    jobs = [
        lambda: records.write.mode("append").partitionBy("dataset", "export_date").parquet(loaded_root),
        lambda: quarantined.write.mode("append").parquet(quarantine_root),
    ]
    with ThreadPoolExecutor(max_workers=2) as pool:
        for done in [pool.submit(j) for j in jobs]:
            done.result()
    return loaded_root, quarantine_root
