"""Small builders for hand-written test rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerflow.schemas import CANCELLATION, LEDGER, PAYMENT, RAW_LEDGER

T0 = dt.datetime(2026, 3, 25, 12, 0, 0)
EPOCH = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def money(v) -> Decimal | None:
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


def ledger_df(spark, rows):
    """rows: (bank, user, amount, seconds_after_T0, note)"""
    data = [(b, u, money(a), None if t is None else ts(t), n) for b, u, a, t, n in rows]
    return spark.createDataFrame(data, LEDGER)


def raw_ledger_df(spark, rows):
    """rows: (bank, user, amount text, epoch seconds, note)"""
    return spark.createDataFrame(rows, RAW_LEDGER)


def payments_df(spark, rows):
    """rows: (payment_id, seconds_after_T0, sbank, suser, rbank, ruser, amount)"""
    data = [(p, ts(t), sb, su, rb, ru, money(a)) for p, t, sb, su, rb, ru, a in rows]
    return spark.createDataFrame(data, PAYMENT)


def cancellations_df(spark, ids):
    return spark.createDataFrame([(i, T0) for i in ids], CANCELLATION)


def opening(bank, user, amount):
    return (bank, user, amount, -3600, "opening balance")


def rows_by_operator(df, operator, metric):
    """Collects ``df``; returns its rows and the sum of a metric over the plan's operators of
    that name.  Adaptive execution is off meanwhile, so that the plan is the one that ran."""
    spark, adaptive = df.sparkSession, "spark.sql.adaptive.enabled"
    before = spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")
    try:
        rows, total = df.collect(), 0
        left = [df._jdf.queryExecution().executedPlan()]
        while left:
            node = left.pop()
            if node.nodeName() == operator:
                total += node.metrics().apply(metric).value()
            left += [node.children().apply(i) for i in range(node.children().size())]
        return rows, total
    finally:
        spark.conf.set(adaptive, before)
