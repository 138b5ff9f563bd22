WITH mutes AS (
    SELECT message_id AS cause, chat_id, sender, moderation.ts AS since,
        moderation.ts + to_minutes(moderation.sanction.mute_duration) AS ends_at
    FROM messages WHERE moderation.sanction.mute_duration > 0
)
SELECT message_id, chat_id, sender, ts, count(*) AS mute_count, max(ends_at) AS muted_until
FROM messages JOIN mutes USING (chat_id, sender)
WHERE cause != message_id AND since <= ts AND ts < ends_at GROUP BY ALL
