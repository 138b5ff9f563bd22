WITH {{settlement_steps}}
SELECT DISTINCT game_id, country_id, coalesce(new_counter, c.debt_counter) AS debt_counter,
    if(r.round_no % 10 = 0 AND coalesce(new_counter, c.debt_counter) > 2, 'ELIMINADO', 'ACTIVO')
        AS status
FROM countries c JOIN ({{open_rounds}}) r USING (game_id)
LEFT JOIN charged USING (game_id, country_id)
WHERE c.status = 'ACTIVO'
