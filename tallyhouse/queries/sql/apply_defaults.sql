WITH {{dump_cells}}
SELECT line_id, column_name, source, text AS filled_value FROM cells WHERE omitted AND has_default
