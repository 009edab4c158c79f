"""Hand-written cases for the payment rules: funds, order, validation, money."""

from __future__ import annotations

from decimal import Decimal

from ledgerflow.operators import (admission, balances, ledger, messages, payments,
                                  )
from tests.helpers import (ledger_df, opening, payments_df,
                           raw_ledger_df)


def statuses(df):
    return {r.payment_id: r.status for r in df.collect()}


def test_order_matters(spark):
    led = ledger_df(spark, [opening("0001", "a", 100)])
    reqs = payments_df(spark, [(1, 1, "0001", "a", "0002", "x", 80),
                               (2, 2, "0001", "a", "0002", "x", 50),
                               (3, 3, "0001", "a", "0002", "x", 20)])
    ordered = admission.admit(reqs, led)
    assert statuses(ordered) == {1: "accepted", 2: "insufficient_funds", 3: "accepted"}
    met = {r.payment_id: r.balance for r in ordered.collect()}
    assert met == {1: Decimal("100.00"), 2: Decimal("20.00"), 3: Decimal("20.00")}
    assert set(statuses(admission.check_funds(reqs, led)).values()) == {"accepted"}


def test_credit_of_the_same_batch_is_not_spendable(spark):
    led = ledger_df(spark, [opening("0001", "a", 100), opening("0001", "b", 0)])
    reqs = payments_df(spark, [(1, 1, "0001", "a", "0001", "b", 10),
                               (2, 2, "0001", "b", "0001", "c", 10)])
    assert statuses(admission.admit(reqs, led)) == {1: "accepted", 2: "insufficient_funds"}


def test_invalid_requests_in_order_of_reasons(spark):
    base = ["0001", "a", "0002", "b"]
    rows = []
    for i in range(4):
        ids = list(base)
        ids[i] = None
        rows.append((10 + i, 0, *ids, 5))
    rows += [(20, 0, *base, None), (21, 0, *base, -5), (22, 0, "0001", "a,b", "0002", "b", 5),
             (23, 0, "", "a", "0002", "b", 5), (24, 0, "0001", "a", "0002", None, -5),
             (25, 0, "0001", " a", "0002", "b", 0), (26, 0, "0001", "a", "0001", "a", 1)]
    got = {r.payment_id: r.reject_reason
           for r in payments.validate(payments_df(spark, rows)).collect()}
    assert got == {10: "missing_field", 11: "missing_field", 12: "missing_field",
                   13: "missing_field", 20: "missing_field", 21: "negative_amount",
                   22: "invalid_id", 23: "invalid_id", 24: "missing_field", 25: None, 26: None}


def test_cents_and_whole_dollars(spark):
    raw = raw_ledger_df(spark, [("0001", "a", "5.75", 0, "x"), ("0001", "a", "5.75", 0, "x"),
                                ("0001", "a", "-0.50", 0, "x")])
    exact = balances.user_balances(ledger.normalize(raw)).first().balance
    whole = balances.user_balances(ledger.normalize(raw, whole_dollars=True)).first().balance
    assert exact == Decimal("11.00") and whole == 10


def test_odd_raw_amounts(spark):
    texts = ["5.999", "3000000000", "--5", "abc", " 7.25", "1e3", "12.345", "-43.9", "",
             None, "+5", "-0.005", "\t8\n"]
    raw = raw_ledger_df(spark, [("0001", "a", t, 0, "x") for t in texts])
    cents = [r.net_change for r in ledger.normalize(raw).collect()]
    whole = [r.net_change for r in ledger.normalize(raw, whole_dollars=True).collect()]
    D = Decimal
    assert cents == [D("6.00"), D("3000000000.00"), None, None, D("7.25"), D("1000.00"),
                     D("12.35"), D("-43.90"), None, None, D("5.00"), D("-0.01"), D("8.00")]
    assert whole == [5, None, None, None, 7, 1000, 12, -43, None, None, 5, 0, 8]


def test_malformed_messages_are_flagged_not_fatal(spark):
    from ledgerflow.schemas import TOPIC_RECORD
    from tests.helpers import ts
    values = ["a,b", "1774396838.221127,0001,3,0001,4,5,extra", "1774396838.2,0001,3,0001,4,abc",
              None, "", "1774396838.221127,0001,3,0001,4,5", "1.774396838221127e9,0001,3,0001,4,25.5",
              "1774396838,0001,3,0001,4,--9.5"]
    recs = spark.createDataFrame(
        [("institutionId_0001", 0, i, ts(i), v) for i, v in enumerate(values)], TOPIC_RECORD)
    got = {r.record_offset: r for r in messages.decode(recs).collect()}
    assert [got[i].reject_reason for i in range(len(values))] == [
        "malformed", "malformed", "malformed", "malformed", "malformed", None, None, "malformed"]
    assert got[5].amount == Decimal("5.00") and got[6].amount == Decimal("25.50")
    assert got[6].sent_at == got[5].sent_at
    credits = ledger.credit_entries(messages.decode(recs)).collect()
    assert len(credits) == 2
    assert credits[0].note.startswith("Sent via HUB from 0001 -- 3 at ")


def test_route_reads_only_the_fourth_field(spark):
    from ledgerflow.schemas import TOPIC_RECORD
    from tests.helpers import ts
    values = ["t,0001,3,0003,4,5", "t,0001,3,00003,4,bad,x", "a,b,c", None, "t,1,2,,4,5"]
    recs = spark.createDataFrame([("central_topic", 0, i, ts(0), v)
                                  for i, v in enumerate(values)], TOPIC_RECORD)
    got = [r.topic for r in messages.route(recs).orderBy("record_offset").collect()]
    assert got == ["institutionId_0003", "institutionId_00003", None, None, "institutionId_"]


def test_padded_ids_stay_distinct_through_the_ledger_store(spark, tmp_path):
    from ledgerflow.sources import stores
    led = ledger_df(spark, [opening("0003", "5", 1), opening("00003", "00005", 2),
                            opening("0003", "00005", 3), opening(None, "5", 4),
                            opening("", "5", 5)])
    store = stores.LedgerStore(str(tmp_path / "ledger"))
    stores.append_ledger(led, store)
    back = sorted((r.institution_id or "~", r.user_id, r.net_change)
                  for r in stores.read_ledger(spark, store).collect())
    assert back == sorted((r.institution_id or "~", r.user_id, r.net_change)
                          for r in led.collect())
    only = stores.read_ledger(spark, store, "0003")
    assert sorted(r.user_id for r in only.collect()) == ["00005", "5"]
