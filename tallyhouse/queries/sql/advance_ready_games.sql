WITH waiting AS (
    SELECT game_id, round_no, (
        SELECT count(*) FROM countries c
        WHERE c.game_id = o.game_id AND status = 'ACTIVO' AND len(members) > 0 AND NOT EXISTS (
            FROM ledger l WHERE l.game_id = c.game_id AND l.country_id = c.country_id
                AND l.round_id = o.round_id AND coalesce(entry_kind, 'play') = 'play')
    ) AS waiting_count
    FROM ({{open_rounds}}) o
),
settled AS (
    FROM ({{settle_round}}) WHERE game_id IN (SELECT game_id FROM waiting WHERE waiting_count = 0)
),
afterwards AS (
    SELECT game_id, coalesce(settled.qty, stock.qty) AS qty
    FROM stock LEFT JOIN settled USING (game_id, country_id, resource_no)
    UNION ALL BY NAME SELECT game_id, debt FROM ledger
    UNION ALL BY NAME SELECT game_id, debt FROM settled WHERE consumed IS NOT NULL
    UNION ALL BY NAME SELECT game_id, coalesce(s.status, countries.status) AS status
    FROM countries LEFT JOIN (SELECT DISTINCT game_id, country_id, status FROM settled) s
        USING (game_id, country_id)
),
totals AS (
    SELECT game_id, coalesce(sum(qty), 0)::BIGINT AS stock_total, count(debt) AS entry_count,
        coalesce(sum(debt), 0)::BIGINT AS debt_total,
        count(*) FILTER (status = 'ELIMINADO') AS eliminated_count
    FROM games LEFT JOIN afterwards USING (game_id) GROUP BY ALL
)
SELECT game_id, waiting_count, coalesce(waiting_count = 0, false) AS advanced,
    if(advanced, row_number() OVER (PARTITION BY advanced ORDER BY game_id), NULL)
        + (SELECT max(round_id) FROM rounds) AS new_round_id,
    if(advanced, round_no + 1, NULL) AS new_round_no,
    if(advanced, round_no, games.current_turn) AS current_turn,
    stock_total, entry_count, debt_total, eliminated_count
FROM games LEFT JOIN waiting USING (game_id) JOIN totals USING (game_id)
