WITH sides AS (
    SELECT *, 'offered' AS side, content.proposal.offered AS items FROM messages
    UNION ALL
    SELECT *, 'requested', content.proposal.requested FROM messages
)
SELECT message_id, side, item_no, chat_id, sender, unnest(item)
FROM sides, unnest(items) WITH ORDINALITY AS listed(item, item_no)
WHERE content.kind = 'propuesta_comercio'
