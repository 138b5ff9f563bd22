WITH arrived AS (SELECT DISTINCT * FROM moves),
stored AS (FROM ledger),
{{move_outcomes}}
