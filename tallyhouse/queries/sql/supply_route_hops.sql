WITH RECURSIVE links AS ({{trade_links}}),
sizes AS (SELECT game_id, count(*) AS country_count FROM countries GROUP BY ALL),
reach AS (
    SELECT DISTINCT game_id, country_id, resource_no, 0::BIGINT AS hops, country_id AS supplier_id
    FROM ({{building_lines}}) WHERE list_name = 'outputs' AND amount > 0
    UNION ALL
    SELECT game_id, partner_id, resource_no, hops + 1, min(supplier_id)
    FROM reach JOIN links USING (game_id, country_id) JOIN sizes USING (game_id)
    WHERE hops < country_count GROUP BY ALL
)
SELECT game_id, country_id, resource_no, min(hops) AS hops, arg_min(supplier_id, hops)
    AS supplier_id
FROM countries JOIN game_resources USING (game_id)
LEFT JOIN reach USING (game_id, country_id, resource_no)
GROUP BY ALL
