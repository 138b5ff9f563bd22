SELECT *, round((required - consumed) * 1.5)::BIGINT AS debt
FROM (
    SELECT game_id, round_id, round_no, country_id, quota, resource_no, required,
        qty IS NOT NULL AS held,
        if(held, coalesce((
            SELECT sum(l.consumed) FROM ledger l JOIN rounds e USING (game_id, round_id)
            WHERE l.game_id = r.game_id AND l.country_id = c.country_id
                AND l.resource_no = q.resource_no AND entry_kind IS DISTINCT FROM 'audit'
                AND e.round_no BETWEEN r.round_no - 9 AND r.round_no), 0), 0)::BIGINT AS consumed
    FROM rounds r JOIN countries c USING (game_id)
    JOIN (
        SELECT *, if(quota = 'food', 5000, 3000) AS required FROM ({{classify_basic_resources}})
        UNION ALL
        SELECT game_id, kind, resource_no, 2000 FROM game_resources WHERE kind = 'pbn'
    ) q USING (game_id)
    LEFT JOIN stock USING (game_id, country_id, resource_no)
    WHERE round_no % 10 = 0)
WHERE consumed < required
