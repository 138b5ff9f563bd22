SELECT game_id AS chat_id, chat.created_at AS created_at,
    chat.stats.last_message_at AS last_message_at,
    row_number() OVER (ORDER BY chat.created_at NULLS FIRST, game_id) AS creation_rank,
    row_number() OVER (ORDER BY chat.stats.last_message_at DESC NULLS LAST, game_id)
        AS activity_rank
FROM games WHERE chat IS NOT NULL
