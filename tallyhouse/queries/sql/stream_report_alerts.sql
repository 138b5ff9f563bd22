WITH reporters AS (
    SELECT chat_id, sender, (r.ts AT TIME ZONE 'UTC')::DATE AS day, r.reporter AS reporter,
        min(r.ts) AS first_at, count(*) AS reports
    FROM messages, unnest(interactions.reports) AS listed(r)
    WHERE chat_id IS NOT NULL AND sender IS NOT NULL AND r.reporter IS NOT NULL AND r.ts IS NOT NULL
    GROUP BY ALL
)
SELECT chat_id, sender, day, count(*) AS reporter_count, sum(reports)::BIGINT AS report_count,
    list(first_at ORDER BY first_at)[3] AS alerted_at
FROM reporters GROUP BY ALL HAVING count(*) >= 3
