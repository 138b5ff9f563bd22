SELECT *, row_number() OVER (
    PARTITION BY chat_id ORDER BY reporter_count DESC, first_report_at NULLS LAST, message_id
) AS priority
FROM (
    SELECT message_id, chat_id, sender, content.text AS text,
        count(DISTINCT r.reporter) AS reporter_count, min(r.ts) AS first_report_at
    FROM messages, unnest(interactions.reports) AS listed(r)
    WHERE chat_id IS NOT NULL AND moderation IS NULL
        AND coalesce(status NOT IN ('moderado', 'eliminado'), true) GROUP BY ALL)
