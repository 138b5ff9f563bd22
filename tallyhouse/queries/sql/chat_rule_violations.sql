SELECT message_id, rule, chat_id
FROM (
    SELECT message_id, chat_id, unnest(if(chat IS NULL, ['UNKNOWN_CHAT'], [
        if(list_contains([p.alias FOR p IN chat.participants], sender), NULL, 'NOT_PARTICIPANT'),
        if(visibility = 'privado' AND NOT chat.settings.allow_private, 'PRIVATE_NOT_ALLOWED', NULL),
        if(length(content.text) > chat.settings.max_chars, 'TOO_LONG', NULL),
        if(len(content.emojis) > 0 AND NOT chat.settings.allow_emojis, 'EMOJIS_NOT_ALLOWED', NULL)
    ])) AS rule
    FROM messages LEFT JOIN games ON game_id = chat_id)
WHERE rule IS NOT NULL
