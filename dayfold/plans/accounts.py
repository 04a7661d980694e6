"""Money transfers between accounts.

All transfers are applied as one set-based job: each valid transfer becomes
two signed legs (debit and credit) that are summed per account and joined to
the balances.  Both legs come from the same validated row, so a transfer is
applied completely or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.functions import numeric as nf
from dayfold.operators import windows
from dayfold.session import cut_lineage, scratch_path
from dayfold.sources.tables import read_table


def transfer_reject_reason(known_from, known_to):
    """The first rule a transfer breaks, else NULL."""
    return (
        F.when(~known_from, F.lit("unknown_from_account"))
        .when(~known_to, F.lit("unknown_to_account"))
        .when(F.col("from_account") == F.col("to_account"), F.lit("same_account"))
        .when(F.col("amount").isNull(), F.lit("missing_amount"))
        .when(F.col("amount") <= 0, F.lit("non_positive_amount"))
    )


def validate_transfers(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Distinct transfers with a ``reason`` column (NULL for valid ones)."""
    ids = accounts.select(F.col("account_id").alias("_id")).distinct()
    t = transfers.distinct()
    marked = (
        t.join(ids.withColumnRenamed("_id", "_from"), t["from_account"] == F.col("_from"), "left")
        .join(ids.withColumnRenamed("_id", "_to"), t["to_account"] == F.col("_to"), "left")
    )
    return marked.select(
        *t.columns, transfer_reject_reason(F.col("_from").isNotNull(), F.col("_to").isNotNull()).alias("reason")
    )


def transfer_legs(valid: DataFrame) -> DataFrame:
    """Two signed rows per transfer: what leaves ``from_account`` and what reaches ``to_account``."""
    leg = F.explode(
        F.array(
            F.struct(F.col("from_account").alias("account_id"), F.col("to_account").alias("other_account"),
                     (-F.col("amount")).alias("delta")),
            F.struct(F.col("to_account").alias("account_id"), F.col("from_account").alias("other_account"),
                     F.col("amount").alias("delta")),
        )
    )
    return valid.select("transfer_id", "requested_at", leg.alias("leg")).select("transfer_id", "requested_at", "leg.*")


def apply_transfers(accounts: DataFrame, transfers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (balances, rejected transfers).

    Legs are pre-aggregated per account before meeting the balances, so an
    account sending a large share of all transfers is one row in the join.
    """
    checked = cut_lineage(validate_transfers(accounts, transfers))  # both results read it
    legs = transfer_legs(checked.where(F.col("reason").isNull()))
    net = legs.groupBy("account_id").agg(F.sum("delta").alias("net"))
    balances = accounts.join(net, "account_id", "left").select(
        "account_id",
        F.col("balance").alias("balance_before"),
        (F.col("balance") + F.coalesce(F.col("net"), F.lit(0))).cast("decimal(18,2)").alias("balance_after"),
    )
    rejects = checked.where(F.col("reason").isNotNull())
    return balances, rejects


def account_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Apply all transfers; rejected transfers are written beside the result with their reason."""
    balances, rejects = apply_transfers(read_table(spark, root, "accounts"), read_table(spark, root, "transfers"))
    rejects.write.mode("overwrite").parquet(scratch_path(spark, "transfer_rejects"))
    return balances


def account_statements(spark: SparkSession, root: str) -> DataFrame:
    """Every account's debits and credits in time order, with the balance after each.

    An account may hold a large share of all entries, so entries are numbered
    and summed in ranges, not in one task per account.
    """
    accounts = read_table(spark, root, "accounts")
    checked = validate_transfers(accounts, read_table(spark, root, "transfers"))
    entries = transfer_legs(checked.where(F.col("reason").isNull()))
    order = [F.col(c).asc() for c in ("requested_at", "transfer_id", "other_account", "delta")]
    summed = windows.grouped_prefix_sums(entries, ["account_id"], order, {"entry_no": F.lit(1), "moved": "delta"})
    return summed.join(accounts.select("account_id", "balance"), "account_id").select(
        "account_id", F.col("entry_no").cast("bigint").alias("entry_no"), "transfer_id", "requested_at", "other_account",
        F.col("delta").cast("decimal(12,2)").alias("amount"),
        (F.col("balance") + F.col("moved")).cast("decimal(22,2)").alias("balance_after"),
    )


def transfer_amount_transcendental(spark: SparkSession, root: str) -> DataFrame:
    """Roots, logarithms, exponentials and trigonometry on amounts; undefined results are NULL."""
    x = F.col("amount").cast("double")
    return read_table(spark, root, "transfers").select(
        "transfer_id",
        nf.safe_sqrt(x).alias("sqrt_x"),
        nf.safe_log(x).alias("ln_x"),
        nf.safe_log10(x).alias("log10_x"),
        nf.safe_log2(x).alias("log2_x"),
        nf.safe_log(x, 3).alias("log3_x"),
        nf.safe_exp(x / 100000).alias("exp_scaled"),
        F.sin(x).alias("sin_x"),
        F.cos(x).alias("cos_x"),
        nf.safe_tan(x).alias("tan_x"),
        F.atan(x).alias("atan_x"),
        F.atan2(x, F.lit(1000.0)).alias("atan2_x"),
        nf.safe_asin(x / 10000).alias("asin_scaled"),
        nf.safe_acos(x / 10000).alias("acos_scaled"),
        nf.safe_cot(x).alias("cot_x"),
        F.degrees(x / 1000).alias("degrees_x"),
        F.radians(x).alias("radians_x"),
        F.pi().alias("pi_value"),
    )


# ------------------------------------------------------------ reference SQL (DuckDB)

ACCOUNT_TRANSFERS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
v AS (SELECT * FROM t WHERE from_account IN (SELECT account_id FROM accounts)
        AND to_account IN (SELECT account_id FROM accounts) AND from_account <> to_account AND amount > 0),
legs AS (SELECT from_account AS account_id, -amount AS delta FROM v UNION ALL SELECT to_account, amount FROM v),
net AS (SELECT account_id, sum(delta) AS net FROM legs GROUP BY 1)
SELECT a.account_id, a.balance AS balance_before, CAST(a.balance + coalesce(net.net, 0) AS DECIMAL(18,2)) AS balance_after
FROM accounts a LEFT JOIN net USING (account_id)
"""

TRANSFER_AMOUNT_TRANSCENDENTAL_SQL = """
SELECT transfer_id,
       CASE WHEN x >= 0 THEN sqrt(x) END AS sqrt_x, CASE WHEN x > 0 THEN ln(x) END AS ln_x,
       CASE WHEN x > 0 THEN log10(x) END AS log10_x, CASE WHEN x > 0 THEN log2(x) END AS log2_x,
       CASE WHEN x > 0 THEN ln(x) / ln(3) END AS log3_x, exp(x / 100000) AS exp_scaled,
       sin(x) AS sin_x, cos(x) AS cos_x, tan(x) AS tan_x, atan(x) AS atan_x, atan2(x, 1000) AS atan2_x,
       CASE WHEN abs(x / 10000) <= 1 THEN asin(x / 10000) END AS asin_scaled,
       CASE WHEN abs(x / 10000) <= 1 THEN acos(x / 10000) END AS acos_scaled,
       CASE WHEN x <> 0 THEN cos(x) / sin(x) END AS cot_x, degrees(x / 1000) AS degrees_x, radians(x) AS radians_x,
       pi() AS pi_value
FROM (SELECT transfer_id, CAST(amount AS DOUBLE) AS x FROM transfers) t
"""


def transfer_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Distinct transfer requests that cannot be applied, with the first rule each breaks."""
    _, rejects = apply_transfers(read_table(spark, root, "accounts"), read_table(spark, root, "transfers"))
    return rejects.select("transfer_id", "from_account", "to_account", "amount", "requested_at", "reason")


TRANSFER_REJECTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers)
SELECT transfer_id, from_account, to_account, amount, requested_at,
       CASE WHEN from_account NOT IN (SELECT account_id FROM accounts) THEN 'unknown_from_account'
            WHEN to_account NOT IN (SELECT account_id FROM accounts) THEN 'unknown_to_account'
            WHEN from_account = to_account THEN 'same_account'
            WHEN amount IS NULL THEN 'missing_amount'
            ELSE 'non_positive_amount' END AS reason
FROM t
WHERE from_account NOT IN (SELECT account_id FROM accounts) OR to_account NOT IN (SELECT account_id FROM accounts)
   OR from_account = to_account OR amount IS NULL OR amount <= 0
"""

ACCOUNT_STATEMENTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM transfers WHERE from_account IN (SELECT account_id FROM accounts)
        AND to_account IN (SELECT account_id FROM accounts) AND from_account <> to_account AND amount > 0),
legs AS (SELECT from_account AS account_id, transfer_id, requested_at, to_account AS other_account, -amount AS amount FROM v
         UNION ALL SELECT to_account, transfer_id, requested_at, from_account, amount FROM v)
SELECT account_id, row_number() OVER w AS entry_no, transfer_id, requested_at, other_account, l.amount,
       a.balance + sum(l.amount) OVER w AS balance_after
FROM legs l JOIN accounts a USING (account_id)
WINDOW w AS (PARTITION BY account_id ORDER BY requested_at, transfer_id, other_account, l.amount
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
