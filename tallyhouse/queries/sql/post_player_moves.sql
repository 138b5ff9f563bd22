WITH arrived AS (
    SELECT * RENAME (entry_id AS move_id) FROM ledger WHERE coalesce(entry_kind, 'play') = 'play'
),
stored AS (FROM ledger WHERE entry_kind != 'play'),
{{move_outcomes}}
