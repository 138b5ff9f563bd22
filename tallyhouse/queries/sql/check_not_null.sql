WITH {{dump_cells}}
SELECT line_id, column_name, source FROM cells WHERE required AND value IS NULL
