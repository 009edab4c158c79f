"""Sketch-based and sampled estimates: distinct senders, balance quantiles,
heavy recipients, exact latency percentiles and audit samples.

The sketches (HyperLogLog++, the quantile summary behind
``percentile_approx``) merge map-side, so a hot bank or day costs one small
sketch per task, never its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.functions import starts_with, utc_day
from ledgerflow.operators.ledger import credit_prefix
from ledgerflow.operators.payments import distinct_requests, valid_payments
from ledgerflow.schemas import ACCOUNT, PAYMENT, TOTAL


def approx_active_senders(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct sending accounts per bank and UTC day, by HyperLogLog++.

    ``rsd`` 1% keeps a 5% error bound five standard deviations away.
    """
    senders = requests.filter(F.col("sender_institution_id").isNotNull()
                              & F.col("sender_user_id").isNotNull())
    return senders.groupBy("sender_institution_id", utc_day("sent_at").alias("day")).agg(
        F.approx_count_distinct("sender_user_id", rsd).cast("bigint").alias("senders"))


def approx_balance_quantiles(balances: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile balance per bank.

    ``percentile_approx`` returns a value of the data whose rank is within
    n / accuracy of the target.
    """
    known = balances.filter(F.col("institution_id").isNotNull() & F.col("balance").isNotNull())
    q = F.percentile_approx("balance", [0.5, 0.9, 0.99], accuracy)
    return known.groupBy("institution_id").agg(F.count(F.lit(1)).alias("accounts"),
                                               q.alias("_q")).select(
        "institution_id", "accounts", F.col("_q")[0].cast(TOTAL).alias("p50"),
        F.col("_q")[1].cast(TOTAL).alias("p90"), F.col("_q")[2].cast(TOTAL).alias("p99"))


def heavy_recipients(raw_ledger: DataFrame, min_share: float = 0.01,
                     network: str = "HUB") -> DataFrame:
    """Accounts receiving at least ``min_share`` of all hub credits.

    One grouping with map-side partial counts: a hot account is a single
    combined row per task.  The total N is a scalar subquery; counts are exact,
    which is within any error the estimate allows.
    """
    credits = raw_ledger.filter(starts_with("note", credit_prefix(network))
                                & F.col("institution_id").isNotNull()
                                & F.col("user_id").isNotNull())
    total = credits.select(F.count(F.lit(1))).scalar()
    counts = credits.groupBy(*ACCOUNT).agg(F.count(F.lit(1)).alias("credits_estimate"))
    return counts.filter(F.col("credits_estimate") >= total * F.lit(min_share)).select(
        *ACCOUNT, "credits_estimate",
        (F.col("credits_estimate") / total).cast("double").alias("share"))


def exact_percentiles(df: DataFrame, group: str, value: str, percents: list[int],
                      bucket: Column) -> DataFrame:
    """Nearest-rank percentiles per group, exact, without sorting a whole group.

    The value axis is cut into ``bucket``s (non-decreasing in ``value``).  Bucket
    counts and their running totals locate, for each percentile, the one bucket
    holding the target rank; only the rows of those few buckets are ranked.
    Returns ``group, n, p<k>`` columns.
    """
    b = df.select(F.col(group).alias("_g"), F.col(value).alias("_v"), bucket.alias("_b"))
    counts = b.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_nb"))
    w = Window.partitionBy("_g").orderBy("_b")
    cum = counts.select("*", (F.sum("_nb").over(w.rowsBetween(Window.unboundedPreceding, 0))
                              - F.col("_nb")).alias("_before"),
                        F.sum("_nb").over(Window.partitionBy("_g")).alias("_n"))
    pct = F.explode(F.array(*[F.lit(p) for p in percents])).alias("_p")
    with_p = cum.select("*", pct)
    # rank = ceil(p * n / 100) in integer arithmetic
    rank = F.floor((F.col("_n") * F.col("_p") + 99) / 100).cast("bigint")
    targets = with_p.select("_g", "_b", "_p", "_n", (rank - F.col("_before")).alias("_local"),
                            "_before", "_nb").filter(
        (F.col("_local") >= 1) & (F.col("_local") <= F.col("_nb")))
    rows = b.join(targets.select("_g", "_b").distinct(), ["_g", "_b"], "left_semi")
    ranked = rows.withColumn("_rn", F.row_number().over(
        Window.partitionBy("_g", "_b").orderBy("_v")))
    picked = ranked.join(targets, ["_g", "_b"]).filter(F.col("_rn") == F.col("_local"))
    out = picked.groupBy("_g").agg(
        F.max("_n").alias("n"),
        *[F.max(F.when(F.col("_p") == p, F.col("_v"))).alias(f"p{p}") for p in percents])
    return out.withColumnRenamed("_g", group)


def audit_sample(requests: DataFrame, seed: int, percent: int = 1) -> DataFrame:
    """A reproducible uniform sample of valid requests, ``percent``% per sending
    bank: exactly max(1, ceil(n * percent / 100)) distinct payments each.

    Every payment gets a seeded 64-bit hash as its random key; the sample is
    the k smallest keys of its bank (a uniform k-subset).  The k-th key is
    found without sorting a bank: keys are cut into 65,536 ranges by their top
    16 bits, range counts (reduced map-side) locate the range holding the
    k-th key, every range below it is taken whole, and only that one range is
    ranked.
    """
    cols = [f.name for f in PAYMENT.fields]
    key = F.xxhash64(F.lit(seed), F.col("payment_id"))
    population = distinct_requests(valid_payments(requests)).select(
        *cols, key.alias("_key"), F.shiftrightunsigned(key, 48).alias("_bucket"))
    bank = "sender_institution_id"
    counts = population.groupBy(bank, "_bucket").agg(F.count(F.lit(1)).alias("_nb"))
    w = Window.partitionBy(bank).orderBy("_bucket")
    cum = counts.select(
        bank, "_bucket", "_nb",
        (F.sum("_nb").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_nb"))
        .alias("_before"),
        F.sum("_nb").over(Window.partitionBy(bank)).alias("population"))
    k = F.greatest(F.lit(1), F.ceil(F.col("population") * percent / 100)).cast("bigint")
    # One row per bank: the range holding its k-th key and the rank inside it.
    target = cum.filter((F.col("_before") < k) & (k <= F.col("_before") + F.col("_nb"))).select(
        bank, "population", F.col("_bucket").alias("_target"),
        (k - F.col("_before")).alias("_local"))
    placed = population.join(target, bank)
    below = placed.filter(F.col("_bucket") < F.col("_target"))
    edge = placed.filter(F.col("_bucket") == F.col("_target"))
    ranked = edge.withColumn("_rn", F.row_number().over(
        Window.partitionBy(bank).orderBy("_key", "payment_id")))
    picked = ranked.filter(F.col("_rn") <= F.col("_local")).drop("_rn")
    return below.unionByName(picked).select(*cols, "population")
