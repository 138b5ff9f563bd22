WITH {{dump_cells}}
SELECT min(line_id) AS first_line_id, key_kind, source, max(line_id) AS last_line_id,
    count(*) AS line_count
FROM own_keys GROUP BY source, key_kind, key HAVING count(*) > 1
