WITH {{settlement_steps}}
SELECT game_id, country_id, resource_no, after_charges AS qty, consumed,
    if(shortfall = 0, 0, round(shortfall + 1.5 * coalesce((
        SELECT sum(l.debt)::BIGINT FROM ledger l JOIN rounds r USING (game_id, round_id)
        WHERE l.game_id = c.game_id AND l.country_id = c.country_id
            AND l.resource_no = c.resource_no AND r.round_no = c.round_no - 10), 0)))::BIGINT
                AS debt,
    new_counter AS debt_counter,
    if(round_no % 10 = 0 AND new_counter > 2, 'ELIMINADO', 'ACTIVO') AS status
FROM charged c
