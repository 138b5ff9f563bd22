WITH {{exported_documents}}
SELECT line_id, message_id IS NOT NULL AS accepted, message_id, chat_id, ts,
    doc ->> 'tipo_mensaje' AS visibility, sender, doc ->> 'destinatario_alias' AS recipient,
    doc ->> '$.contenido.tipo' AS content_kind, text, like_count, report_count,
    list_min(try_cast(doc ->> '$.interacciones.denuncias[*].timestamp."$date"' AS TIMESTAMPTZ[]))
        AS first_report_at,
    list_sum(
        (doc ->> '$.contenido.propuesta_comercio.recursos_ofrecidos[*].cantidad')::BIGINT[]
    )::BIGINT AS offered_qty,
    status,
    try_cast(doc ->> '$.moderacion.fecha_moderacion."$date"' AS TIMESTAMPTZ) AS moderated_at,
    (doc ->> '$.moderacion.sancion_aplicada.duracion_silencio')::BIGINT AS mute_duration
FROM dump_lines LEFT JOIN exported_messages USING (line_id)
WHERE source = 'messages'
