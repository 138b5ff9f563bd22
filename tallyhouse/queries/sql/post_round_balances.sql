WITH held AS (FROM ({{capped_stock}}) JOIN ({{open_rounds}}) USING (game_id)),
lines AS (FROM ({{building_lines}}) JOIN held USING (game_id, country_id, resource_no)),
credits AS (
    SELECT game_id, country_id, resource_no, list(amount ORDER BY building_id NULLS LAST) AS amounts
    FROM (
        SELECT game_id, country_id, resource_no, building_id, amount
        FROM lines JOIN asset_types USING (type_id)
        ANTI JOIN (FROM ledger WHERE entry_kind = 'output')
            USING (game_id, country_id, resource_no, round_id, building_id)
        WHERE list_name = 'outputs' AND family = 'building' AND category = 'produccion'
        UNION ALL
        SELECT game_id, country_id, resource_no, NULL, 10000
        FROM held ANTI JOIN (FROM ledger WHERE entry_kind = 'grant')
            USING (game_id, country_id, resource_no, round_id)
        WHERE kind = 'pbn' AND round_no % 10 = 0)
    GROUP BY ALL
),
upkeep AS (
    SELECT game_id, country_id, resource_no, list(amount ORDER BY building_id) AS costs
    FROM lines WHERE list_name = 'upkeep_costs' AND cap IS NOT NULL GROUP BY ALL
),
credited AS (
    SELECT *, list_reduce(list_prepend(qty, amounts), lambda b, a: least(b + a, cap)) AS balance
    FROM held LEFT JOIN credits USING (game_id, country_id, resource_no)
    LEFT JOIN upkeep USING (game_id, country_id, resource_no)
)
SELECT game_id, country_id, resource_no, coalesce(list_sum(amounts), 0)::BIGINT AS credited,
    coalesce(list_sum(paid), 0)::BIGINT AS upkeep,
    list_reduce(list_prepend(balance, paid), lambda b, a: least(b - a, cap)) AS qty
FROM (SELECT *, list_filter(costs, lambda a: a <= balance) AS paid FROM credited)
