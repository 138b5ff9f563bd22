SELECT message_id, chat_id, content.kind AS content_kind,
    p.* EXCLUDE (message_id), a.* EXCLUDE (message_id), s.* EXCLUDE (message_id)
FROM messages
LEFT JOIN (
    SELECT message_id, content.proposal.transport AS transport,
        content.proposal.valid_turns AS valid_turns,
        coalesce(len(content.proposal.offered), 0) AS offered_count,
        coalesce(len(content.proposal.requested), 0) AS requested_count
    FROM messages WHERE content.kind = 'propuesta_comercio') p USING (message_id)
LEFT JOIN (
    SELECT message_id, content.action.kind AS action_kind, content.action.building AS building,
        content.action.detail AS detail, content.action.total_cost AS total_cost
    FROM messages WHERE content.kind = 'accion_juego') a USING (message_id)
LEFT JOIN (
    SELECT message_id, content.strategy.turns AS turns, content.strategy.notes AS notes,
        coalesce(array_to_string(content.strategy.goals, ','), '') AS goals
    FROM messages WHERE content.kind = 'estrategia_compartida') s USING (message_id)
WHERE content.kind IS NOT NULL
