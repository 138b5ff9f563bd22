WITH RECURSIVE lines AS (
    SELECT *, row_number() OVER (
        PARTITION BY game_id, country_id, resource_no ORDER BY building_id) AS n
    FROM ({{building_lines}}) WHERE list_name = 'initial_costs'
),
walk AS (
    SELECT game_id, country_id, resource_no, cap, 0::BIGINT AS n, qty AS balance, true AS paid
    FROM ({{capped_stock}})
    UNION ALL
    SELECT game_id, country_id, resource_no, cap, lines.n,
        if(walk.balance >= amount, least(walk.balance - amount, cap), walk.balance),
        walk.balance >= amount
    FROM walk JOIN lines USING (game_id, country_id, resource_no) WHERE lines.n = walk.n + 1
)
SELECT building_id, resource_no, amount AS cost,
    CASE WHEN paid IS NULL THEN 'NO_STOCK_ROW' WHEN NOT paid THEN 'INSUFFICIENT_STOCK' END
        AS reject_code,
    balance
FROM lines LEFT JOIN walk USING (game_id, country_id, resource_no, n)
