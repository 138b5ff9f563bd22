WITH {{dump_cells}}
SELECT line_id, v['entry_id']::BIGINT AS entry_id, v['game_id'] AS game_id,
    v['country_id']::BIGINT AS country_id, v['resource_no']::BIGINT AS resource_no,
    v['round_id']::BIGINT AS round_id, v['consumed']::BIGINT AS consumed,
    v['produced']::BIGINT AS produced, v['debt']::BIGINT AS debt,
    CASE v['suspended'] WHEN 'S' THEN true WHEN 'N' THEN false END AS suspended,
    CASE v['reduced'] WHEN 'S' THEN true WHEN 'N' THEN false END AS reduced,
    v['note'] AS note,
    coalesce(v['suspended'] NOT IN ('S', 'N') OR v['reduced'] NOT IN ('S', 'N'), false) AS bad_flag
FROM (
    SELECT line_id, map(list(column_name), list(value)) AS v
    FROM cells WHERE source = 'ledger' GROUP BY ALL)
