-- Common table expressions: the accepted message and chat lines of the dump.
documents AS (
    SELECT line_id, source, try_cast(body AS JSON) AS doc FROM dump_lines
),
exported_messages AS (
    SELECT line_id, doc, doc ->> '$._id."$oid"' AS message_id, doc ->> 'chat_id' AS chat_id,
        try_cast(doc ->> '$.timestamp."$date"' AS TIMESTAMPTZ) AS ts,
        doc ->> 'remitente_alias' AS sender, doc ->> 'estado' AS status,
        doc ->> '$.contenido.texto' AS text,
        coalesce(json_array_length(doc, '$.interacciones.likes_usuarios'), 0)::BIGINT AS like_count,
        coalesce(json_array_length(doc, '$.interacciones.denuncias'), 0)::BIGINT AS report_count
    FROM documents
    WHERE source = 'messages' AND message_id IS NOT NULL
        AND (ts IS NOT NULL OR (doc ->> 'timestamp') IS NULL)
),
exported_chats AS (
    SELECT line_id, doc, doc ->> '_id' AS chat_id,
        try_cast(doc ->> '$.fecha_creacion."$date"' AS TIMESTAMPTZ) AS created_at
    FROM documents
    WHERE source = 'chats' AND chat_id IS NOT NULL
        AND (created_at IS NOT NULL OR (doc ->> 'fecha_creacion') IS NULL)
)
