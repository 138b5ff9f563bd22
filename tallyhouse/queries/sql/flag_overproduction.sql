SELECT entry_id, produced, produced > 0 AND coalesce(produced > production_limit, false)
    AS over_limit,
    CASE WHEN over_limit THEN true
        WHEN produced > 0 AND cap IS NOT NULL THEN coalesce(l.suspended, false)
        ELSE l.suspended END AS suspended,
    if(over_limit, concat(l.note,
        ' Sobreproduccion: se suspende produccion para la proxima ronda.'),
        l.note) AS note
FROM ledger l LEFT JOIN ({{capped_stock}}) USING (game_id, country_id, resource_no)
