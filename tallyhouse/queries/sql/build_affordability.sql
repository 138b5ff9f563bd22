SELECT seq, resource_no, template_id, required, coalesce(qty, 0) AS held,
    greatest(required - held, 0) AS missing, max(missing) OVER (PARTITION BY seq) = 0 AS affordable
FROM (SELECT DISTINCT * FROM requests WHERE kind = 'build')
JOIN ({{building_cost_template}}) USING (game_id, type_id)
LEFT JOIN stock USING (game_id, country_id, resource_no)
