WITH proposals AS (
    FROM messages WHERE visibility = 'privado' AND content.kind = 'propuesta_comercio'
),
matches AS (
    SELECT message_id, trade_id, traded_at, content.proposal.valid_turns AS valid_turns,
        (SELECT count(*) FROM rounds r WHERE r.game_id = t.game_id
            AND started_at > ts AND started_at <= traded_at) AS turns_waited
    FROM proposals JOIN trades t ON t.game_id = chat_id AND kind = 'TRUEQUE' AND traded_at >= ts
    JOIN countries o ON o.game_id = t.game_id AND o.country_id = origin_id
    JOIN countries d ON d.game_id = t.game_id AND d.country_id = destination_id
    WHERE list_contains([m.alias FOR m IN o.members], sender)
        AND list_contains([m.alias FOR m IN d.members], recipient)
        AND list_has_any([i.resource_no FOR i IN content.proposal.offered],
            [l.resource_no FOR l IN legs IF l.side = 'origin' AND l.direction = 'ENVIO'])
        AND list_has_any([i.resource_no FOR i IN content.proposal.requested],
            [l.resource_no FOR l IN legs IF l.side = 'destination' AND l.direction = 'ENVIO'])
)
SELECT message_id, trade_id, traded_at, turns_waited
FROM proposals
LEFT JOIN (FROM matches WHERE coalesce(turns_waited <= valid_turns, true)) USING (message_id)
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY traded_at, trade_id) = 1
