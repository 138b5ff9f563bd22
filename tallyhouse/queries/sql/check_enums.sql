WITH {{dump_cells}}
SELECT line_id, column_name, source, value AS bad_value
FROM cells WHERE NOT list_contains(allowed, value)
