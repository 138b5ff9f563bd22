-- Continues a WITH clause that has the moves as `arrived`, and the ledger before them as `stored`.
judged AS (
    SELECT arrived.*, CASE
        WHEN s.qty IS NULL AND game_id IS NOT NULL AND country_id IS NOT NULL
            AND resource_no IS NOT NULL THEN 'NO_STOCK_ROW'
        WHEN r.round_id IS NULL AND game_id IS NOT NULL AND arrived.round_id IS NOT NULL
            THEN 'UNKNOWN_ROUND' END AS reject_code,
        if(produced > 0, produced > production_limit, NULL) AS over_limit
    FROM arrived LEFT JOIN ({{capped_stock}}) s USING (game_id, country_id, resource_no)
    LEFT JOIN rounds r USING (game_id, round_id)
)
SELECT move_id, reject_code,
    (SELECT coalesce(max(entry_id), 0) FROM stored) + row_number() OVER (ORDER BY move_id)
        AS entry_id,
    consumed, produced, if(over_limit, true, coalesce(suspended, over_limit)) AS suspended,
    if(over_limit, concat(note, ' Sobreproduccion: se suspende produccion para la proxima ronda.'),
        note) AS note
FROM judged WHERE reject_code IS NULL
UNION ALL BY NAME
SELECT move_id, reject_code FROM judged WHERE reject_code IS NOT NULL
