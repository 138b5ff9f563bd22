SELECT b.game_id, type_id, building_id AS template_id, r.resource_no, line.qty AS required
FROM (
    FROM buildings WHERE type_id IS NOT NULL
    QUALIFY building_id = min(building_id) OVER (PARTITION BY game_id, type_id)
) b, unnest(initial_costs) AS lines(line), game_resources r
WHERE r.game_id = b.game_id AND r.resource_no = line.resource_no
