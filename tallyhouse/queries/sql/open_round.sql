SELECT game_id,
    (SELECT coalesce(max(round_id), 0)
    FROM rounds) + row_number() OVER (ORDER BY game_id) AS round_id,
    (SELECT coalesce(max(round_no), 0) + 1 FROM rounds r WHERE r.game_id = g.game_id) AS round_no,
    TIMESTAMPTZ '2025-07-01 00:00:00+00' AS started_at,
    (SELECT max(r.round_id) FROM rounds r WHERE r.game_id = g.game_id) AS previous_round_id,
    (SELECT count(*) FROM ({{suspended_last_round}}) s WHERE s.game_id = g.game_id)
        AS suspended_count
FROM games g
