WITH events AS (
    SELECT 'message' AS kind, message_id AS id, chat_id AS game_id, ts, sender FROM messages
    UNION ALL SELECT 'trade', trade_id::VARCHAR, game_id, traded_at, NULL FROM trades
),
placed AS (
    SELECT game_id, round_id, kind, sender FROM events JOIN rounds USING (game_id)
    WHERE started_at <= ts
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY started_at DESC, round_id DESC) = 1
        AND coalesce(ended_at > ts, true)
),
posted AS (
    SELECT game_id, round_id, sum(produced) AS produced, sum(debt) AS debt FROM ledger GROUP BY ALL
)
SELECT game_id, round_id, round_no, count(*) FILTER (kind = 'message') AS message_count,
    count(DISTINCT sender) AS sender_count, count(*) FILTER (kind = 'trade') AS trade_count,
    coalesce(produced, 0)::BIGINT AS produced, coalesce(debt, 0)::BIGINT AS debt
FROM rounds LEFT JOIN placed USING (game_id, round_id) LEFT JOIN posted USING (game_id, round_id)
GROUP BY ALL
