WITH {{exported_documents}}
SELECT chat_id, line_id, count(*) OVER (PARTITION BY chat_id) AS versions, created_at,
    (doc ->> '$.configuracion.permitir_mensajes_privados')::BOOLEAN AS allow_private,
    (doc ->> '$.configuracion.max_caracteres_mensaje')::BIGINT AS max_chars,
    coalesce(json_array_length(doc, '$.participantes'), 0)::BIGINT AS participant_count,
    coalesce(len([a FOR a IN (doc ->> '$.participantes[*].activo') IF a = 'true']), 0)
        AS active_count,
    list_max(try_cast(doc ->> '$.participantes[*].fecha_union."$date"' AS TIMESTAMPTZ[]))
        AS last_joined_at,
    (doc ->> '$.estadisticas.total_mensajes')::BIGINT AS stored_messages,
    try_cast(doc ->> '$.estadisticas.ultimo_mensaje."$date"' AS TIMESTAMPTZ) AS last_message_at,
    doc ->> 'version_esquema' AS schema_version
FROM exported_chats
QUALIFY line_id = max(line_id) OVER (PARTITION BY chat_id)
