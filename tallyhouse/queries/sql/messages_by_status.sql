SELECT message_id, chat_id, sender, status, coalesce(len(interactions.reports), 0) AS report_count,
    list_min([r.ts FOR r IN interactions.reports]) AS first_report_at,
    moderation.ts AS moderated_at, moderation.moderator AS moderator, moderation.reason AS reason,
    moderation.action AS action, moderation.sanction.kind AS sanction_kind,
    moderation.sanction.mute_duration AS mute_duration
FROM messages WHERE status IN ('moderado', 'eliminado')
