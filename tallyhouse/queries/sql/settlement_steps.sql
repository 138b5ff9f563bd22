-- Common table expressions: the balances of the closing countries after each step of a close.
lines AS ({{building_lines}}),
produced AS (
    SELECT s.*, round_no, debt_counter, city_blocks,
        if(kind != 'pbn', least(qty + base_output, cap), qty) AS after_base
    FROM ({{capped_stock}}) s JOIN countries USING (game_id, country_id)
    JOIN ({{open_rounds}}) USING (game_id) WHERE status = 'ACTIVO'
),
judged AS (
    SELECT *, amount <= after_base AS covered,
        bool_and(covered) FILTER (list_name = 'upkeep_costs') OVER (PARTITION BY building_id)
            AS active
    FROM lines JOIN produced USING (game_id, country_id, resource_no) WHERE cap IS NOT NULL
),
moves AS (
    SELECT game_id, country_id, resource_no,
        list(if(list_name = 'outputs', amount, -amount) ORDER BY list_name DESC, building_id)
            AS deltas
    FROM judged WHERE list_name = 'upkeep_costs' AND covered OR list_name = 'outputs' AND active
    GROUP BY ALL
),
worked AS (
    SELECT *,
        list_reduce(list_prepend(after_base, deltas), lambda b, d: least(b + d, cap))
            AS after_buildings,
        if(round_no % 10 = 0, CASE kind WHEN 'consumo' THEN city_blocks WHEN 'pbn' THEN 2000 END,
            NULL)
            AS owed
    FROM produced LEFT JOIN moves USING (game_id, country_id, resource_no)
),
charged AS (
    SELECT *, if(owed IS NULL, NULL, least(owed, after_buildings)) AS consumed,
        owed - consumed AS shortfall,
        if(owed IS NULL, after_buildings,
            least(after_buildings - consumed + if(kind = 'pbn', 10000, 0), cap)) AS after_charges,
        CASE max(shortfall) OVER (PARTITION BY game_id, country_id) > 0
            WHEN true THEN debt_counter + 1 WHEN false THEN 0 ELSE debt_counter END AS new_counter
    FROM worked
)
