WITH {{dump_cells}}
SELECT line_id, column_name, source, parent_source FROM foreign_keys f
WHERE NOT EXISTS (
    FROM own_keys k WHERE k.key_kind = 'primary' AND k.source = f.parent_source AND k.key = f.key)
