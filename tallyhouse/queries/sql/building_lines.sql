SELECT building_id, game_id, country_id, type_id, list_name,
    line.resource_no AS resource_no, line.qty AS amount
FROM (UNPIVOT buildings ON initial_costs, upkeep_costs, outputs INTO NAME list_name VALUE lines),
    unnest(lines) AS listed(line)
