WITH gaps AS (
    SELECT chat_id, ts, sender,
        epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY chat_id ORDER BY ts) AS gap
    FROM messages WHERE chat_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY chat_id ORDER BY ts) AS number
    FROM gaps
)
SELECT chat_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS message_count,
    count(DISTINCT sender) AS sender_count
FROM numbered GROUP BY chat_id, number
