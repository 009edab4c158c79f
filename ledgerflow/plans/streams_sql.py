"""DuckDB statements of what the streaming jobs leave behind once every record
has been consumed, used to test them (views named after the hub's tables)."""

from ledgerflow.plans.batch_sql import (DECODED, FUNDS_CHECK_ORDERED_SQL,
                                        INSTITUTION_LIQUIDITY_SQL, LEDGER_NORMALIZE_SQL, PENDING,
                                        REQUESTS, SIDES, TYPED, USER_BALANCES_SQL, WALK, _with)

TOPIC_STREAM_READ_SQL = """
SELECT topic, record_partition, record_offset, make_timestamp(epoch_us(record_time))
         AS record_time, value
FROM topic_records
WHERE topic = 'central_topic' OR starts_with(topic, 'institutionId_')"""

HUB_ROUTER_SQL = """
SELECT 'institutionId_' || string_split(value, ',')[4] AS topic, value,
       make_timestamp(epoch_us(record_time)) AS record_time
FROM topic_records
WHERE topic = 'central_topic' AND value IS NOT NULL AND len(string_split(value, ',')) >= 4"""

BANK_RECEIVER_SQL = _with(DECODED) + """
SELECT recipient_institution_id AS institution_id, recipient_user_id AS user_id,
       amount AS net_change, record_time AS posted_at,
       'Sent via HUB from ' || sender_institution_id || ' -- ' || sender_user_id || ' at '
         || sent_at_raw AS note
FROM checked_records
WHERE reject_reason IS NULL AND starts_with(topic, 'institutionId_')"""

RECEIVER_DEDUP_STREAM_SQL = _with(DECODED) + """
SELECT any_value(recipient_institution_id) AS institution_id,
       any_value(recipient_user_id) AS user_id, any_value(amount) AS net_change,
       date_trunc('second', min(record_time_full)) AS posted_at,
       any_value('Sent via HUB from ' || sender_institution_id || ' -- ' || sender_user_id
                 || ' at ' || sent_at_raw) AS note
FROM checked_records
WHERE reject_reason IS NULL AND starts_with(topic, 'institutionId_')
GROUP BY topic, value"""

LEDGER_STREAM_APPEND_SQL = _with(TYPED, DECODED) + """
SELECT * FROM typed
UNION ALL
SELECT recipient_institution_id, recipient_user_id, amount, record_time,
       'Sent via HUB from ' || sender_institution_id || ' -- ' || sender_user_id || ' at '
         || sent_at_raw
FROM checked_records
WHERE reject_reason IS NULL AND starts_with(topic, 'institutionId_')"""

LEDGER_APPEND_SQL = _with(TYPED, REQUESTS, PENDING, WALK) + """
SELECT * FROM typed
UNION ALL
SELECT sender_institution_id, sender_user_id, CAST(-amount AS DECIMAL(18,2)),
       date_trunc('second', sent_at),
       'sent via HUB to ' || recipient_institution_id || '-' || recipient_user_id
FROM accepted"""

TOPIC_PUBLISH_SQL = _with(TYPED, REQUESTS, PENDING, WALK) + """
SELECT 'central_topic' AS topic,
       printf('%d.%06d', epoch_us(sent_at) // 1000000, epoch_us(sent_at) % 1000000) || ','
       || concat_ws(',', sender_institution_id, sender_user_id, recipient_institution_id,
                    recipient_user_id, CAST(amount AS VARCHAR)) AS value,
       sent_at AS record_time
FROM accepted"""

LEDGER_TAIL_SQL = "SELECT * FROM ledger_entries"

HOURLY_VOLUME_STREAM_SQL = _with(DECODED) + """
SELECT time_bucket(INTERVAL 1 HOUR, sent_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, sent_at) + INTERVAL 1 HOUR AS window_end,
       recipient_institution_id, count(*) AS payments, sum(amount) AS amount
FROM checked_records WHERE topic = 'central_topic' AND reject_reason IS NULL
GROUP BY ALL"""

OVERDUE_CREDIT_ALERTS_SQL = _with(TYPED, SIDES) + """,
counted AS (
  SELECT sender_institution_id, sender_user_id, recipient_institution_id, recipient_user_id, amount,
         sent_second, sum(d) AS debits,
         sum(c) FILTER (epoch_us(posted_at) // 1000000 <= sent_second + 600) AS in_time, sum(c) AS credits
  FROM sides WHERE COLUMNS(* EXCLUDE (posted_at)) IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (in_time, credits), coalesce(in_time, 0) AS in_time,
       credits - coalesce(in_time, 0) AS late
FROM counted WHERE debits > coalesce(in_time, 0)
  AND sent_second + 600 < (SELECT max(posted_epoch) FROM ledger_entries)"""

SQL = {
    "topic_stream_read": TOPIC_STREAM_READ_SQL,
    "hub_router": HUB_ROUTER_SQL,
    "topic_fanout_write": HUB_ROUTER_SQL,
    "bank_receiver": BANK_RECEIVER_SQL,
    "receiver_dedup_stream": RECEIVER_DEDUP_STREAM_SQL,
    "ledger_stream_append": LEDGER_STREAM_APPEND_SQL,
    "ledger_scan": LEDGER_NORMALIZE_SQL,
    "ledger_append": LEDGER_APPEND_SQL,
    "topic_publish": TOPIC_PUBLISH_SQL,
    "ledger_tail": LEDGER_TAIL_SQL,
    "user_balance_monitor": USER_BALANCES_SQL,
    "liquidity_monitor": INSTITUTION_LIQUIDITY_SQL,
    "monitor_snapshot": INSTITUTION_LIQUIDITY_SQL,
    "balance_snapshot_upsert": USER_BALANCES_SQL,
    "hourly_volume_stream": HOURLY_VOLUME_STREAM_SQL,
    "stream_funds_check": FUNDS_CHECK_ORDERED_SQL,
    "overdue_credit_alerts": OVERDUE_CREDIT_ALERTS_SQL,
}
