WITH lines AS (
    FROM ({{building_lines}}) JOIN ({{capped_stock}}) USING (game_id, country_id, resource_no)
    WHERE cap IS NOT NULL
)
SELECT building_id, count(*) FILTER (list_name = 'upkeep_costs') AS line_count,
    count(*) FILTER (list_name = 'upkeep_costs' AND qty >= amount) AS paid_count,
    coalesce(sum(amount) FILTER (list_name = 'upkeep_costs' AND qty >= amount), 0)::BIGINT
        AS debited,
    line_count > 0 AND line_count = paid_count AS active,
    if(active, coalesce(sum(amount) FILTER (list_name = 'outputs'), 0), 0)::BIGINT AS yielded
FROM buildings LEFT JOIN lines USING (building_id) GROUP BY building_id
