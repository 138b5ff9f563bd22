WITH RECURSIVE charges AS (
    SELECT game_id, country_id, resource_no, round_no,
        greatest(arg_min(if(kind = 'pbn', 2000, city_blocks) - consumed, entry_id), 0) AS shortfall
    FROM ledger JOIN rounds USING (game_id, round_id) JOIN countries USING (game_id, country_id)
    JOIN game_resources USING (game_id, resource_no)
    WHERE entry_kind = 'charge' AND round_no % 10 = 0
        AND (kind = 'pbn' OR kind = 'consumo' AND city_blocks IS NOT NULL)
    GROUP BY ALL
),
walk AS (
    SELECT *, shortfall AS debt FROM charges
    ANTI JOIN (SELECT * REPLACE (round_no + 10 AS round_no) FROM charges)
        USING (game_id, country_id, resource_no, round_no)
    UNION ALL
    SELECT c.*, if(c.shortfall = 0, 0, round(c.shortfall + 1.5 * debt))::BIGINT
    FROM walk JOIN charges c USING (game_id, country_id, resource_no)
    WHERE c.round_no = walk.round_no + 10
)
FROM walk
