WITH RECURSIVE legs AS (
    SELECT game_id, country_id, resource_no, if(direction = 'ENVIO', -qty, qty) AS amount,
        row_number() OVER (
            PARTITION BY game_id, country_id, resource_no ORDER BY trade_id, leg_no) AS n
    FROM ({{trade_legs}}) WHERE direction IN ('ENVIO', 'RECEPCION')
),
possible AS (
    SELECT game_id, country_id, resource_no FROM countries JOIN game_resources USING (game_id)
    UNION
    SELECT game_id, country_id, resource_no FROM stock
),
walk AS (
    SELECT game_id, country_id, resource_no, 3 * production_limit AS cap, qty IS NULL AS is_new,
        0::BIGINT AS n, qty
    FROM possible LEFT JOIN stock USING (game_id, country_id, resource_no)
    LEFT JOIN game_resources USING (game_id, resource_no)
    UNION ALL
    SELECT game_id, country_id, resource_no, cap, is_new, legs.n,
        if(qty IS NULL, round(amount), least(round(qty + amount), cap))::BIGINT
    FROM walk JOIN legs USING (game_id, country_id, resource_no) WHERE legs.n = walk.n + 1
)
SELECT game_id, country_id, resource_no, qty,
    CASE WHEN is_new THEN 'inserted' WHEN n > 0 THEN 'updated' ELSE 'kept' END AS outcome,
    n AS legs_applied
FROM walk WHERE qty IS NOT NULL
QUALIFY n = max(n) OVER (PARTITION BY game_id, country_id, resource_no)
