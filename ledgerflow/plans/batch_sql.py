"""DuckDB statements of what the batch jobs return, used to test them.

Each constant is a complete query over the hub's tables registered as views
under their own names (ledger_entries, payment_requests, cancellations,
topic_records, institutions).  They state results, not plans: a recursive CTE
stands in for ordered admission, window sums for running totals.
"""

# Typed ledger entries: amount text to cents (half away from zero), epoch to time.
TYPED = r"""
typed AS (
  SELECT institution_id, user_id,
         TRY_CAST(CASE WHEN regexp_matches(regexp_replace(net_change, '^\s+|\s+$', '', 'g'),
                                           '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                       THEN regexp_replace(net_change, '^\s+|\s+$', '', 'g') END
                  AS DECIMAL(18,2)) AS net_change,
         make_timestamp(posted_epoch * 1000000) AS posted_at,
         note
  FROM ledger_entries)"""

REQUESTS = r"""
requests AS (
  SELECT payment_id, make_timestamp(epoch_us(sent_at)) AS sent_at, sender_institution_id,
         sender_user_id, recipient_institution_id, recipient_user_id, amount
  FROM payment_requests),
validated AS (
  SELECT *, CASE
      WHEN sender_institution_id IS NULL OR sender_user_id IS NULL
        OR recipient_institution_id IS NULL OR recipient_user_id IS NULL
        OR amount IS NULL THEN 'missing_field'
      WHEN amount < 0 THEN 'negative_amount'
      WHEN sender_institution_id = '' OR sender_user_id = '' OR recipient_institution_id = ''
        OR recipient_user_id = '' OR contains(sender_institution_id, ',')
        OR contains(sender_user_id, ',') OR contains(recipient_institution_id, ',')
        OR contains(recipient_user_id, ',') THEN 'invalid_id'
    END AS reject_reason
  FROM requests)"""

PENDING = r"""
distinct_requests AS (
  SELECT DISTINCT * FROM validated),
pending AS (
  SELECT * FROM distinct_requests
  WHERE reject_reason IS NULL
    AND payment_id NOT IN (SELECT payment_id FROM cancellations WHERE payment_id IS NOT NULL)),
sender_balance AS (
  SELECT institution_id, user_id, sum(net_change) AS balance
  FROM typed GROUP BY institution_id, user_id)"""

WALK = r"""
ordered AS (
  SELECT p.*, b.balance AS opening,
         row_number() OVER (PARTITION BY p.sender_institution_id, p.sender_user_id
                            ORDER BY p.sent_at, p.payment_id) AS seq
  FROM pending p LEFT JOIN sender_balance b
    ON b.institution_id = p.sender_institution_id AND b.user_id = p.sender_user_id),
walk AS (
  SELECT payment_id, sender_institution_id, sender_user_id, seq, amount,
         CAST(opening AS DECIMAL(28,2)) AS balance
  FROM ordered WHERE seq = 1
  UNION ALL
  SELECT o.payment_id, o.sender_institution_id, o.sender_user_id, o.seq, o.amount,
         CAST(CASE WHEN w.balance >= w.amount THEN w.balance - w.amount ELSE w.balance END
              AS DECIMAL(28,2))
  FROM walk w JOIN ordered o
    ON o.sender_institution_id = w.sender_institution_id
   AND o.sender_user_id = w.sender_user_id AND o.seq = w.seq + 1),
admitted AS (
  SELECT *, CASE WHEN balance IS NULL THEN 'no_balance'
                 WHEN balance >= amount THEN 'accepted'
                 ELSE 'insufficient_funds' END AS status
  FROM walk),
accepted AS (
  SELECT p.* FROM pending p JOIN admitted a USING (payment_id) WHERE a.status = 'accepted'),
added AS (
  SELECT sender_institution_id AS institution_id, sender_user_id AS user_id,
         CAST(-amount AS DECIMAL(18,2)) AS net_change,
         date_trunc('second', sent_at) AS posted_at,
         'sent via HUB to ' || recipient_institution_id || '-' || recipient_user_id AS note
  FROM accepted
  UNION ALL
  SELECT recipient_institution_id, recipient_user_id, amount, date_trunc('second', sent_at),
         'Sent via HUB from ' || sender_institution_id || ' -- ' || sender_user_id || ' at '
           || printf('%d.%06d', epoch_us(sent_at) // 1000000, epoch_us(sent_at) % 1000000)
  FROM accepted)"""

DECODED = r"""
decoded AS (
  SELECT topic, record_partition, record_offset,
         f[1] AS sent_at_raw,
         make_timestamp(CAST(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[1], '^\s+|\s+$', '', 'g'),
                                           '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                                      THEN regexp_replace(f[1], '^\s+|\s+$', '', 'g') END
                             AS DECIMAL(38,6)) * 1000000 AS BIGINT)) AS sent_at,
         f[2] AS sender_institution_id, f[3] AS sender_user_id,
         f[4] AS recipient_institution_id, f[5] AS recipient_user_id,
         TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[6], '^\s+|\s+$', '', 'g'),
                                           '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                       THEN regexp_replace(f[6], '^\s+|\s+$', '', 'g') END
                  AS DECIMAL(18,2)) AS amount,
         date_trunc('second', make_timestamp(epoch_us(record_time))) AS record_time,
         make_timestamp(epoch_us(record_time)) AS record_time_full,
         len(f) AS n_fields, value
  FROM (SELECT *, string_split(value, ',') AS f FROM topic_records)),
checked_records AS (
  SELECT *, CASE WHEN n_fields = 6 AND sent_at IS NOT NULL AND amount IS NOT NULL THEN NULL
                 ELSE 'malformed' END AS reject_reason
  FROM decoded)"""


def _with(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",".join(ctes) + "\n"


LEDGER_NORMALIZE_SQL = _with(TYPED) + "SELECT * FROM typed"

USER_BALANCES_SQL = _with(TYPED) + """
SELECT institution_id, user_id, sum(net_change) AS balance, max(posted_at) AS last_activity
FROM typed GROUP BY ALL"""

INSTITUTION_LIQUIDITY_SQL = _with(TYPED) + """
SELECT institution_id, sum(net_change) AS balance, max(posted_at) AS last_activity
FROM typed GROUP BY ALL"""

ACCOUNT_ENTRIES_SQL = _with(TYPED) + """
SELECT * FROM typed WHERE institution_id = '0007' AND user_id = '1000000000007'"""

ACCOUNT_BALANCE_SQL = _with(TYPED) + """
SELECT '0007' AS institution_id, '1000000000007' AS user_id, sum(net_change) AS balance
FROM typed WHERE institution_id = '0007' AND user_id = '1000000000007'"""

LOWEST_BALANCES_SQL = _with(TYPED) + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY balance ASC NULLS FIRST, institution_id ASC NULLS FIRST,
                                     user_id ASC NULLS FIRST) AS position, *
  FROM (SELECT institution_id, user_id, sum(net_change) AS balance,
               max(posted_at) AS last_activity
        FROM typed GROUP BY ALL))
WHERE position <= 20"""

BALANCE_AS_OF_SQL = _with(TYPED) + """
SELECT institution_id, user_id, sum(net_change) AS balance, max(posted_at) AS last_activity
FROM typed WHERE posted_at <= TIMESTAMP '2026-03-15 00:00:00' GROUP BY ALL"""

PAYMENT_BUILD_SQL = _with(REQUESTS) + "SELECT * FROM requests"

PAYMENT_VALIDATE_SQL = _with(REQUESTS) + "SELECT * FROM validated"

PAYMENT_CANCEL_SQL = _with(REQUESTS) + """
SELECT * FROM requests
WHERE payment_id NOT IN (SELECT payment_id FROM cancellations WHERE payment_id IS NOT NULL)"""

REQUEST_DEDUP_SQL = _with(REQUESTS) + """
SELECT *, count(*) AS copies FROM requests GROUP BY ALL"""

MESSAGE_PREVIEW_SQL = _with(REQUESTS) + """
SELECT payment_id, concat_ws(',', sender_institution_id, sender_user_id,
                             recipient_institution_id, recipient_user_id,
                             CAST(amount AS VARCHAR)) AS preview
FROM validated WHERE reject_reason IS NULL"""

MESSAGE_ENCODE_SQL = _with(REQUESTS) + """
SELECT payment_id,
       printf('%d.%06d', epoch_us(sent_at) // 1000000, epoch_us(sent_at) % 1000000) || ','
       || concat_ws(',', sender_institution_id, sender_user_id, recipient_institution_id,
                    recipient_user_id, CAST(amount AS VARCHAR)) AS message
FROM validated WHERE reject_reason IS NULL"""

FUNDS_CHECK_SQL = _with(TYPED, REQUESTS, PENDING) + """
SELECT p.payment_id, p.sender_institution_id, p.sender_user_id, p.amount,
       CAST(b.balance AS DECIMAL(28,2)) AS balance,
       CASE WHEN b.balance IS NULL THEN 'no_balance'
            WHEN b.balance < p.amount THEN 'insufficient_funds'
            ELSE 'accepted' END AS status
FROM pending p LEFT JOIN sender_balance b
  ON b.institution_id = p.sender_institution_id AND b.user_id = p.sender_user_id"""

FUNDS_CHECK_ORDERED_SQL = _with(TYPED, REQUESTS, PENDING, WALK) + """
SELECT payment_id, sender_institution_id, sender_user_id, seq, amount, balance, status
FROM admitted"""

PAYMENT_SUBMISSION_SQL = _with(TYPED, REQUESTS, PENDING, WALK) + """
SELECT d.payment_id,
       coalesce(d.reject_reason,
                CASE WHEN d.payment_id IN (SELECT payment_id FROM cancellations
                                           WHERE payment_id IS NOT NULL) THEN 'cancelled' END,
                a.status) AS status,
       a.balance
FROM distinct_requests d LEFT JOIN admitted a USING (payment_id)"""

LEDGER_DEBIT_ENTRIES_SQL = _with(TYPED, REQUESTS, PENDING, WALK) + """
SELECT payment_id, sender_institution_id AS institution_id, sender_user_id AS user_id,
       CAST(-amount AS DECIMAL(18,2)) AS net_change, date_trunc('second', sent_at) AS posted_at,
       'sent via HUB to ' || recipient_institution_id || '-' || recipient_user_id AS note
FROM accepted"""

LEDGER_POSTINGS_SQL = _with(TYPED, REQUESTS, PENDING, WALK) + """
SELECT * FROM typed UNION ALL SELECT * FROM added"""

TRANSFER_SETTLEMENT_SQL = _with(TYPED, REQUESTS, PENDING, WALK) + """
SELECT institution_id, user_id,
       CAST(sum(CASE WHEN before THEN net_change END) AS DECIMAL(28,2)) AS balance_before,
       CAST(sum(net_change) AS DECIMAL(28,2)) AS balance_after,
       CAST(coalesce(sum(net_change), 0) - coalesce(sum(CASE WHEN before THEN net_change END), 0)
            AS DECIMAL(28,2)) AS delta
FROM (SELECT *, true AS before FROM typed UNION ALL SELECT *, false FROM added)
GROUP BY institution_id, user_id"""

SETTLEMENT_TO_LIQUIDITY_SQL = _with(TYPED, REQUESTS, PENDING, WALK) + """
SELECT institution_id, CAST(sum(net_change) AS DECIMAL(28,2)) AS balance,
       max(posted_at) AS last_activity
FROM (SELECT * FROM typed UNION ALL SELECT * FROM added) GROUP BY institution_id"""

CONSERVATION_CHECK_SQL = _with(TYPED, REQUESTS, PENDING, WALK) + """
SELECT b.t AS total_before, a.t AS total_after, c.n AS accepted, d.n AS entries_added,
       (a.t = b.t AND d.n = 2 * c.n) AS holds
FROM (SELECT CAST(sum(net_change) AS DECIMAL(28,2)) AS t FROM typed) b,
     (SELECT CAST(sum(net_change) AS DECIMAL(28,2)) AS t
      FROM (SELECT net_change FROM typed UNION ALL SELECT net_change FROM added)) a,
     (SELECT count(*) AS n FROM accepted) c,
     (SELECT count(*) AS n FROM added) d"""

REFUSAL_SUMMARY_SQL = _with(TYPED, REQUESTS, PENDING, WALK) + """
SELECT d.sender_institution_id,
       coalesce(d.reject_reason,
                CASE WHEN d.payment_id IN (SELECT payment_id FROM cancellations
                                           WHERE payment_id IS NOT NULL) THEN 'cancelled' END,
                a.status) AS status,
       count(*) AS payments, CAST(sum(d.amount) AS DECIMAL(28,2)) AS amount
FROM distinct_requests d LEFT JOIN admitted a USING (payment_id)
GROUP BY ALL"""

MESSAGE_DECODE_SQL = _with(DECODED) + """
SELECT topic, record_partition, record_offset, sent_at_raw, sent_at, sender_institution_id,
       sender_user_id, recipient_institution_id, recipient_user_id, amount, record_time,
       reject_reason
FROM checked_records"""

MESSAGE_ROUTE_SQL = """
SELECT record_partition, record_offset,
       'institutionId_' || string_split(value, ',')[4] AS topic, value,
       make_timestamp(epoch_us(record_time)) AS record_time
FROM topic_records WHERE topic = 'central_topic'"""

LEDGER_CREDIT_ENTRIES_SQL = _with(DECODED) + """
SELECT topic, record_partition, record_offset, recipient_institution_id AS institution_id,
       recipient_user_id AS user_id, amount AS net_change, record_time AS posted_at,
       'Sent via HUB from ' || sender_institution_id || ' -- ' || sender_user_id || ' at '
         || sent_at_raw AS note
FROM checked_records
WHERE reject_reason IS NULL AND starts_with(topic, 'institutionId_')"""

DELIVERY_LATENCY_SQL = _with(DECODED) + """
SELECT topic, count(*) AS records,
       quantile_disc(lat, 0.5) AS p50_us, quantile_disc(lat, 0.95) AS p95_us,
       quantile_disc(lat, 0.99) AS p99_us, max(lat) AS max_us
FROM (SELECT topic, epoch_us(record_time_full) - epoch_us(sent_at) AS lat
      FROM checked_records WHERE reject_reason IS NULL)
GROUP BY topic"""

HUB_MESSAGE_DEDUP_SQL = """
SELECT value, arg_min(record_partition, (record_time, record_partition, record_offset))
         AS record_partition,
       arg_min(record_offset, (record_time, record_partition, record_offset)) AS record_offset,
       make_timestamp(epoch_us(min(record_time))) AS record_time, count(*) AS copies
FROM topic_records WHERE topic = 'central_topic' AND value IS NOT NULL
GROUP BY value"""

MALFORMED_MESSAGE_REPORT_SQL = _with(DECODED) + """,
bad AS (SELECT *, row_number() OVER (PARTITION BY topic
                                     ORDER BY record_time_full, record_partition, record_offset)
                    AS rn
        FROM checked_records WHERE reject_reason = 'malformed')
SELECT topic, count(*) AS malformed, count(*) FILTER (WHERE value IS NULL) AS null_values,
       max(record_partition) FILTER (WHERE rn = 1) AS first_offset_partition,
       max(record_offset) FILTER (WHERE rn = 1) AS first_offset,
       max(value) FILTER (WHERE rn = 1) AS first_value
FROM bad GROUP BY topic"""

INEFFECTIVE_CANCELLATIONS_SQL = """
SELECT payment_id, count(*) AS attempts, make_timestamp(epoch_us(min(cancelled_at)))
         AS first_cancelled_at
FROM cancellations
WHERE payment_id NOT IN (SELECT payment_id FROM payment_requests)
GROUP BY payment_id"""

BANK_SCREENING_SQL = """
WITH r AS (SELECT DISTINCT payment_id, sender_institution_id, recipient_institution_id
           FROM payment_requests)
SELECT payment_id, CASE WHEN i.institution_id IS NULL THEN 'unknown_sender_bank'
                        ELSE 'suspended_sender_bank' END AS issue,
       sender_institution_id AS bank_id
FROM r LEFT JOIN institutions i ON i.institution_id = r.sender_institution_id
WHERE sender_institution_id IS NOT NULL AND (i.institution_id IS NULL OR i.status = 'suspended')
UNION ALL
SELECT payment_id, CASE WHEN i.institution_id IS NULL THEN 'unknown_recipient_bank'
                        ELSE 'suspended_recipient_bank' END,
       recipient_institution_id
FROM r LEFT JOIN institutions i ON i.institution_id = r.recipient_institution_id
WHERE recipient_institution_id IS NOT NULL
  AND (i.institution_id IS NULL OR i.status = 'suspended')"""

ACCOUNT_STATEMENT_SQL = _with(TYPED) + """
SELECT institution_id, user_id, entry_no, posted_at, net_change, note,
       CAST(sum(coalesce(net_change, 0)) OVER (PARTITION BY institution_id, user_id
            ORDER BY entry_no) AS DECIMAL(28,2)) AS running_balance
FROM (SELECT *, row_number() OVER (PARTITION BY institution_id, user_id
             ORDER BY posted_at, note ASC NULLS FIRST, net_change ASC NULLS FIRST) AS entry_no
      FROM typed
      WHERE institution_id IS NOT NULL AND user_id IS NOT NULL AND posted_at IS NOT NULL)"""

DAILY_ACCOUNT_BALANCES_SQL = _with(TYPED) + """,
e AS (SELECT * FROM typed
      WHERE institution_id IS NOT NULL AND user_id IS NOT NULL AND posted_at IS NOT NULL),
last AS (SELECT max(CAST(posted_at AS DATE)) AS d FROM typed),
days AS (
  SELECT institution_id, user_id, CAST(unnest(generate_series(min(CAST(posted_at AS DATE)),
                                                (SELECT d FROM last), INTERVAL 1 DAY)) AS DATE)
           AS day
  FROM e GROUP BY institution_id, user_id),
per_day AS (
  SELECT institution_id, user_id, CAST(posted_at AS DATE) AS day,
         sum(coalesce(net_change, 0)) AS net, count(*) AS entries
  FROM e GROUP BY ALL)
SELECT d.institution_id, d.user_id, d.day,
       CAST(sum(coalesce(p.net, 0)) OVER (PARTITION BY d.institution_id, d.user_id
            ORDER BY d.day) AS DECIMAL(28,2)) AS balance,
       coalesce(p.entries, 0) AS entries
FROM days d LEFT JOIN per_day p USING (institution_id, user_id, day)"""

INSTITUTION_DAILY_LIQUIDITY_SQL = _with(TYPED) + """,
e AS (SELECT institution_id, CAST(posted_at AS DATE) AS day, coalesce(net_change, 0) AS v
      FROM typed WHERE institution_id IS NOT NULL AND posted_at IS NOT NULL),
days AS (
  SELECT institution_id, CAST(unnest(generate_series(min(day),
                                                     (SELECT max(CAST(posted_at AS DATE)) FROM typed),
                                                     INTERVAL 1 DAY)) AS DATE) AS day
  FROM e GROUP BY institution_id),
per_day AS (
  SELECT institution_id, day, sum(CASE WHEN v > 0 THEN v ELSE 0 END) AS inflow,
         sum(CASE WHEN v < 0 THEN -v ELSE 0 END) AS outflow, sum(v) AS net, count(*) AS entries
  FROM e GROUP BY ALL)
SELECT d.institution_id, d.day, CAST(coalesce(p.inflow, 0) AS DECIMAL(28,2)) AS inflow,
       CAST(coalesce(p.outflow, 0) AS DECIMAL(28,2)) AS outflow,
       CAST(sum(coalesce(p.net, 0)) OVER (PARTITION BY d.institution_id ORDER BY d.day)
            AS DECIMAL(28,2)) AS closing_balance,
       coalesce(p.entries, 0) AS entries
FROM days d LEFT JOIN per_day p USING (institution_id, day)"""

INTRADAY_LIQUIDITY_LOW_SQL = _with(TYPED) + """,
s AS (SELECT institution_id, date_trunc('second', posted_at) AS second,
             sum(coalesce(net_change, 0)) AS net
      FROM typed WHERE institution_id IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(net) OVER (PARTITION BY institution_id ORDER BY second) AS running FROM s)
SELECT institution_id, CAST(second AS DATE) AS day,
       CAST(min(running) AS DECIMAL(28,2)) AS low_balance,
       arg_min(second, (running, second)) AS low_at,
       CAST(arg_max(running, second) AS DECIMAL(28,2)) AS closing_balance
FROM r GROUP BY ALL"""

OVERDRAFT_AUDIT_SQL = _with(TYPED) + """,
s AS (SELECT institution_id, user_id, date_trunc('second', posted_at) AS second,
             sum(coalesce(net_change, 0)) AS net
      FROM typed WHERE institution_id IS NOT NULL AND user_id IS NOT NULL
                   AND posted_at IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(net) OVER (PARTITION BY institution_id, user_id ORDER BY second)
                  AS running FROM s)
SELECT institution_id, user_id, min(second) FILTER (WHERE running < 0) AS first_negative_at,
       CAST(min(running) AS DECIMAL(28,2)) AS lowest_balance,
       CAST(arg_max(running, second) AS DECIMAL(28,2)) AS final_balance
FROM r GROUP BY ALL HAVING min(running) < 0"""

INTERBANK_FLOWS_SQL = _with(TYPED) + """
SELECT institution_id AS sender_institution_id,
       split_part(substr(note, 17), '-', 1) AS recipient_institution_id,
       CAST(posted_at AS DATE) AS day, count(*) AS payments,
       CAST(sum(-net_change) AS DECIMAL(28,2)) AS amount
FROM typed
WHERE starts_with(note, 'sent via HUB to ') AND institution_id IS NOT NULL
  AND net_change IS NOT NULL AND posted_at IS NOT NULL
GROUP BY ALL"""

NET_SETTLEMENT_POSITIONS_SQL = _with(TYPED) + """
SELECT institution_id, CAST(posted_at AS DATE) AS day,
       CAST(coalesce(sum(-net_change) FILTER (WHERE starts_with(note, 'sent via HUB to ')), 0)
            AS DECIMAL(28,2)) AS sent,
       CAST(coalesce(sum(net_change) FILTER (WHERE starts_with(note, 'Sent via HUB from ')), 0)
            AS DECIMAL(28,2)) AS received,
       CAST(coalesce(sum(net_change) FILTER (WHERE starts_with(note, 'Sent via HUB from ')), 0)
            - coalesce(sum(-net_change) FILTER (WHERE starts_with(note, 'sent via HUB to ')), 0)
            AS DECIMAL(28,2)) AS net
FROM typed
WHERE (starts_with(note, 'sent via HUB to ') OR starts_with(note, 'Sent via HUB from '))
  AND institution_id IS NOT NULL AND net_change IS NOT NULL AND posted_at IS NOT NULL
GROUP BY ALL"""

TOP_RECIPIENTS_SQL = _with(TYPED) + """
SELECT institution_id, position, user_id, received, credits FROM (
  SELECT institution_id, user_id, CAST(sum(net_change) AS DECIMAL(28,2)) AS received,
         count(*) AS credits,
         row_number() OVER (PARTITION BY institution_id
                            ORDER BY sum(net_change) DESC, user_id) AS position
  FROM typed
  WHERE starts_with(note, 'Sent via HUB from ') AND institution_id IS NOT NULL
    AND user_id IS NOT NULL AND net_change IS NOT NULL
  GROUP BY institution_id, user_id)
WHERE position <= 10"""

DORMANT_ACCOUNTS_SQL = _with(TYPED) + """,
e AS (SELECT * FROM typed WHERE institution_id IS NOT NULL AND user_id IS NOT NULL
                            AND posted_at IS NOT NULL),
a AS (SELECT max(posted_at) AS as_of FROM e)
SELECT institution_id, user_id, max(posted_at) AS last_activity,
       CAST(sum(net_change) AS DECIMAL(28,2)) AS balance,
       (epoch_us((SELECT as_of FROM a)) - epoch_us(max(posted_at))) // 86400000000 AS idle_days
FROM e WHERE posted_at <= (SELECT as_of FROM a)
GROUP BY ALL
HAVING max(posted_at) < (SELECT as_of FROM a) - INTERVAL 7 DAY AND sum(net_change) > 0"""

DUPLICATE_CREDITS_SQL = """
SELECT institution_id, user_id, net_change, note, count(*) AS copies,
       make_timestamp(min(posted_epoch) * 1000000) AS first_posted_at,
       make_timestamp(max(posted_epoch) * 1000000) AS last_posted_at
FROM ledger_entries WHERE starts_with(note, 'Sent via HUB from ')
GROUP BY ALL HAVING count(*) > 1"""

# Both sides of hub payments, with the key that they share.
SIDES = r"""
sides AS (
  SELECT institution_id AS sender_institution_id, user_id AS sender_user_id,
         regexp_extract(note, '^sent via HUB to ([^-]*)-(.*)$', 1) AS recipient_institution_id,
         regexp_extract(note, '^sent via HUB to ([^-]*)-(.*)$', 2) AS recipient_user_id,
         CAST(-net_change AS DECIMAL(18,2)) AS amount, epoch_us(posted_at) // 1000000 AS sent_second,
         posted_at,
         1 AS d, 0 AS c
  FROM typed WHERE regexp_matches(note, '^sent via HUB to ([^-]*)-(.*)$', 's')
  UNION ALL
  SELECT regexp_extract(note, '^Sent via HUB from (.*?) -- (.*) at (.*)$', 1),
         regexp_extract(note, '^Sent via HUB from (.*?) -- (.*) at (.*)$', 2),
         institution_id, user_id, net_change,
         CAST(floor(TRY_CAST(regexp_extract(note, '^Sent via HUB from (.*?) -- (.*) at (.*)$', 3)
                             AS DECIMAL(38,6))) AS BIGINT), posted_at,
         0, 1
  FROM typed WHERE regexp_matches(note, '^Sent via HUB from (.*?) -- (.*) at (.*)$', 's'))"""

DEBIT_CREDIT_RECONCILIATION_SQL = _with(TYPED, SIDES) + """
SELECT sender_institution_id, sender_user_id, recipient_institution_id, recipient_user_id,
       amount, sent_second, sum(d) AS debits, sum(c) AS credits,
       CASE WHEN sum(d) > sum(c) THEN 'missing_credit' ELSE 'missing_debit' END AS issue
FROM sides
WHERE sender_institution_id IS NOT NULL AND sender_user_id IS NOT NULL
  AND recipient_institution_id IS NOT NULL AND recipient_user_id IS NOT NULL
  AND amount IS NOT NULL AND sent_second IS NOT NULL
GROUP BY ALL HAVING sum(d) <> sum(c)"""

PADDED_ID_COLLISIONS_SQL = """
WITH a AS (SELECT DISTINCT institution_id, user_id FROM ledger_entries
           WHERE institution_id IS NOT NULL AND user_id IS NOT NULL),
c AS (SELECT CASE WHEN ltrim(institution_id, '0') = '' THEN '0'
                  ELSE ltrim(institution_id, '0') END AS canonical_institution,
             CASE WHEN ltrim(user_id, '0') = '' THEN '0' ELSE ltrim(user_id, '0') END
               AS canonical_user,
             institution_id || '/' || user_id AS acct
      FROM a)
SELECT canonical_institution, canonical_user, count(*) AS variants,
       list_sort(list(acct)) AS accounts
FROM c GROUP BY ALL HAVING count(*) >= 2"""

ACCOUNTS_WITHOUT_OPENING_SQL = _with(TYPED) + """
SELECT institution_id, user_id, min(posted_at) AS first_posted_at, count(*) AS entries,
       count(*) FILTER (WHERE starts_with(note, 'Sent via HUB from ')) AS credits,
       CAST(sum(net_change) AS DECIMAL(28,2)) AS balance
FROM typed WHERE institution_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL HAVING count(*) FILTER (WHERE note = 'opening balance') = 0"""

LEDGER_COMPACTION_SQL = _with(TYPED) + """
SELECT institution_id, user_id, CAST(sum(net_change) AS DECIMAL(28,2)) AS net_change,
       TIMESTAMP '2026-03-25 00:00:00' AS posted_at, 'opening balance' AS note
FROM typed
WHERE posted_at < TIMESTAMP '2026-03-25 00:00:00' AND institution_id IS NOT NULL
  AND user_id IS NOT NULL
GROUP BY institution_id, user_id
UNION ALL
SELECT institution_id, user_id, CAST(net_change AS DECIMAL(28,2)), posted_at, note FROM typed
WHERE NOT coalesce(posted_at < TIMESTAMP '2026-03-25 00:00:00' AND institution_id IS NOT NULL
                   AND user_id IS NOT NULL, false)"""

WHOLE_DOLLAR_BALANCES_SQL = r"""
WITH w AS (
  SELECT institution_id, user_id,
         TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(net_change, '^\s+|\s+$', '', 'g'),
                                    '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                                THEN regexp_replace(net_change, '^\s+|\s+$', '', 'g') END
                           AS DECIMAL(38,18))) AS INTEGER) AS v,
         make_timestamp(posted_epoch * 1000000) AS posted_at
  FROM ledger_entries)
SELECT institution_id, user_id, CAST(sum(v) AS BIGINT) AS balance, max(posted_at) AS last_activity
FROM w GROUP BY ALL"""

QUARANTINE_REPORT_SQL = _with(REQUESTS) + """
SELECT sender_institution_id, reject_reason, count(*) AS requests,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount, min(sent_at) AS first_sent_at,
       arg_min(payment_id, (sent_at, payment_id)) AS first_payment_id
FROM (SELECT DISTINCT * FROM validated) WHERE reject_reason IS NOT NULL
GROUP BY ALL"""

BILATERAL_NET_POSITIONS_SQL = _with(TYPED) + """,
flows AS (
  SELECT institution_id AS s, split_part(substr(note, 17), '-', 1) AS r,
         CAST(posted_at AS DATE) AS day, sum(-net_change) AS amount
  FROM typed
  WHERE starts_with(note, 'sent via HUB to ') AND institution_id IS NOT NULL
    AND net_change IS NOT NULL AND posted_at IS NOT NULL
  GROUP BY ALL)
SELECT day, least(s, r) AS bank_a, greatest(s, r) AS bank_b,
       CAST(coalesce(sum(amount) FILTER (WHERE s < r), 0) AS DECIMAL(28,2)) AS a_to_b,
       CAST(coalesce(sum(amount) FILTER (WHERE s > r), 0) AS DECIMAL(28,2)) AS b_to_a,
       CAST(coalesce(sum(amount) FILTER (WHERE s < r), 0)
            - coalesce(sum(amount) FILTER (WHERE s > r), 0) AS DECIMAL(28,2)) AS net
FROM flows WHERE s <> r GROUP BY ALL"""

PAYMENT_RISK_FEATURES_SQL = _with(TYPED, SIDES, REQUESTS) + """,
sent AS (SELECT DISTINCT payment_id, epoch_us(sent_at) AS moment, sender_institution_id AS si,
                sender_user_id AS su, recipient_institution_id AS ri, recipient_user_id AS ru, amount
         FROM validated WHERE reject_reason IS NULL),
paid AS (
  SELECT moment, si, su, ri, ru, amount FROM sent
  UNION ALL
  SELECT sent_second * 1000000, sender_institution_id, sender_user_id, recipient_institution_id,
         recipient_user_id, amount
  FROM sides WHERE d = 1 AND COLUMNS(* EXCLUDE (posted_at)) IS NOT NULL),
sender AS (
  SELECT payment_id, count(*) FILTER (p.moment >= s.moment - 3600000000) AS sender_payments_hour,
         coalesce(sum(p.amount) FILTER (p.moment >= s.moment - 86400000000), 0) AS sender_amount_day,
         max(p.amount) AS sender_largest,
         coalesce(bool_or(p.ri = s.ri AND p.ru = s.ru), false) AS known_recipient
  FROM sent s LEFT JOIN paid p ON p.si = s.si AND p.su = s.su AND p.moment < s.moment GROUP BY payment_id),
recipient AS (
  SELECT payment_id, count(DISTINCT (p.si, p.su)) FILTER (p.moment IS NOT NULL) AS recipient_senders_day
  FROM sent s LEFT JOIN paid p
    ON p.ri = s.ri AND p.ru = s.ru AND p.moment < s.moment AND p.moment >= s.moment - 86400000000
  GROUP BY payment_id)
SELECT payment_id, sender_payments_hour,
       sender_amount_day, sender_largest, known_recipient, recipient_senders_day
FROM sender JOIN recipient USING (payment_id)"""

PASS_THROUGH_ACCOUNTS_SQL = _with(TYPED) + """,
moves AS (
  SELECT institution_id, user_id, net_change > 0 AS is_in, abs(net_change) AS money,
         epoch_us(posted_at) // 1000000 AS at,
         sum(abs(net_change)) OVER (PARTITION BY institution_id, user_id, net_change > 0
                                    ORDER BY posted_at ROWS UNBOUNDED PRECEDING) AS upto
  FROM typed WHERE net_change <> 0 AND institution_id IS NOT NULL AND user_id IS NOT NULL
    AND posted_at IS NOT NULL),
met AS (
  SELECT i.institution_id, i.user_id, o.at - i.at AS stay,
         least(i.upto, o.upto) - greatest(i.upto - i.money, o.upto - o.money) AS money
  FROM moves i JOIN moves o ON i.institution_id = o.institution_id AND i.user_id = o.user_id
    AND i.is_in AND NOT o.is_in AND i.upto > o.upto - o.money AND o.upto > i.upto - i.money
  WHERE o.at >= i.at),
stays AS (
  SELECT institution_id, user_id, coalesce(sum(money) FILTER (stay <= 86400), 0) AS passed_on,
         CAST(sum(money * stay) AS DOUBLE) / CAST(sum(money) AS DOUBLE) AS mean_stay_seconds
  FROM met GROUP BY ALL),
totals AS (
  SELECT institution_id, user_id, sum(money) FILTER (is_in) AS received,
         coalesce(sum(money) FILTER (NOT is_in), 0) AS paid_out
  FROM moves GROUP BY ALL HAVING bool_or(is_in))
SELECT institution_id, user_id, received, paid_out, coalesce(passed_on, 0) AS passed_on,
       CAST(coalesce(passed_on, 0) AS DOUBLE) / CAST(received AS DOUBLE) AS passed_share,
       mean_stay_seconds
FROM totals LEFT JOIN stays USING (institution_id, user_id)"""

BANK_FAILURE_STRESS_TEST_SQL = _with(TYPED) + """,
s AS (SELECT institution_id, posted_at, sum(coalesce(net_change, 0)) AS net
      FROM typed WHERE institution_id IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(posted_at AS DATE) AS day,
             sum(net) OVER (PARTITION BY institution_id ORDER BY posted_at) AS running FROM s),
missed AS (
  SELECT regexp_extract(note, '^Sent via HUB from (.*?) -- ', 1, 's') AS failed, institution_id,
         posted_at, CAST(posted_at AS DATE) AS day, coalesce(net_change, 0) AS money
  FROM typed WHERE regexp_matches(note, '^Sent via HUB from (.*?) -- ', 's')
    AND institution_id IS NOT NULL AND posted_at IS NOT NULL),
days AS (SELECT failed, institution_id, day, sum(money) AS missing FROM missed
         WHERE failed <> institution_id GROUP BY ALL),
less AS (SELECT failed, institution_id, posted_at, sum(money) AS money FROM missed GROUP BY ALL),
stressed AS (
  SELECT d.*, r.running, r.running - coalesce(sum(l.money) OVER (
           PARTITION BY d.failed, d.institution_id, d.day ORDER BY r.posted_at), 0) AS left_over
  FROM days d JOIN r USING (institution_id, day)
  LEFT JOIN less l ON l.failed = d.failed AND l.institution_id = d.institution_id
    AND l.posted_at = r.posted_at)
SELECT failed, day, institution_id, missing, min(running), min(left_over),
       min(left_over) < 0 AND min(running) >= 0
FROM stressed GROUP BY failed, day, institution_id, missing"""

SQL = {
    "quarantine_report": QUARANTINE_REPORT_SQL,
    "bilateral_net_positions": BILATERAL_NET_POSITIONS_SQL,
    "ledger_normalize": LEDGER_NORMALIZE_SQL,
    "user_balances": USER_BALANCES_SQL,
    "institution_liquidity": INSTITUTION_LIQUIDITY_SQL,
    "account_entries": ACCOUNT_ENTRIES_SQL,
    "account_balance": ACCOUNT_BALANCE_SQL,
    "lowest_balances": LOWEST_BALANCES_SQL,
    "balance_as_of": BALANCE_AS_OF_SQL,
    "payment_build": PAYMENT_BUILD_SQL,
    "payment_validate": PAYMENT_VALIDATE_SQL,
    "payment_cancel": PAYMENT_CANCEL_SQL,
    "request_dedup": REQUEST_DEDUP_SQL,
    "message_preview": MESSAGE_PREVIEW_SQL,
    "message_encode": MESSAGE_ENCODE_SQL,
    "funds_check": FUNDS_CHECK_SQL,
    "funds_check_ordered": FUNDS_CHECK_ORDERED_SQL,
    "payment_submission": PAYMENT_SUBMISSION_SQL,
    "ledger_debit_entries": LEDGER_DEBIT_ENTRIES_SQL,
    "ledger_postings": LEDGER_POSTINGS_SQL,
    "transfer_settlement": TRANSFER_SETTLEMENT_SQL,
    "settlement_to_liquidity": SETTLEMENT_TO_LIQUIDITY_SQL,
    "conservation_check": CONSERVATION_CHECK_SQL,
    "refusal_summary": REFUSAL_SUMMARY_SQL,
    "message_decode": MESSAGE_DECODE_SQL,
    "message_route": MESSAGE_ROUTE_SQL,
    "ledger_credit_entries": LEDGER_CREDIT_ENTRIES_SQL,
    "delivery_latency": DELIVERY_LATENCY_SQL,
    "hub_message_dedup": HUB_MESSAGE_DEDUP_SQL,
    "malformed_message_report": MALFORMED_MESSAGE_REPORT_SQL,
    "ineffective_cancellations": INEFFECTIVE_CANCELLATIONS_SQL,
    "bank_screening": BANK_SCREENING_SQL,
    "account_statement": ACCOUNT_STATEMENT_SQL,
    "daily_account_balances": DAILY_ACCOUNT_BALANCES_SQL,
    "institution_daily_liquidity": INSTITUTION_DAILY_LIQUIDITY_SQL,
    "intraday_liquidity_low": INTRADAY_LIQUIDITY_LOW_SQL,
    "overdraft_audit": OVERDRAFT_AUDIT_SQL,
    "interbank_flows": INTERBANK_FLOWS_SQL,
    "net_settlement_positions": NET_SETTLEMENT_POSITIONS_SQL,
    "top_recipients": TOP_RECIPIENTS_SQL,
    "dormant_accounts": DORMANT_ACCOUNTS_SQL,
    "duplicate_credits": DUPLICATE_CREDITS_SQL,
    "debit_credit_reconciliation": DEBIT_CREDIT_RECONCILIATION_SQL,
    "padded_id_collisions": PADDED_ID_COLLISIONS_SQL,
    "accounts_without_opening": ACCOUNTS_WITHOUT_OPENING_SQL,
    "ledger_compaction": LEDGER_COMPACTION_SQL,
    "whole_dollar_balances": WHOLE_DOLLAR_BALANCES_SQL,
    "payment_risk_features": PAYMENT_RISK_FEATURES_SQL,
    "pass_through_accounts": PASS_THROUGH_ACCOUNTS_SQL,
    "bank_failure_stress_test": BANK_FAILURE_STRESS_TEST_SQL,
}
