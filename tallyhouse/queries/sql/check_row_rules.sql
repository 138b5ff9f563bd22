WITH {{dump_cells}}
SELECT line_id, source, rule FROM broken_rules
