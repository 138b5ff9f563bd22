WITH RECURSIVE verdicts AS (
    SELECT game_id, country_id, round_no,
        row_number() OVER (PARTITION BY game_id, country_id ORDER BY round_no) AS n,
        EXISTS (FROM ledger l WHERE l.game_id = r.game_id AND l.round_id = r.round_id
            AND l.country_id = c.country_id AND debt > 0) AS in_debt
    FROM countries c JOIN rounds r USING (game_id) WHERE round_no % 10 = 0 AND ended_at IS NOT NULL
),
walk AS (
    SELECT *, in_debt::BIGINT AS debt_counter FROM verdicts WHERE n = 1
    UNION ALL
    SELECT v.*, if(v.in_debt, debt_counter + 1, 0)
    FROM walk JOIN verdicts v USING (game_id, country_id)
    WHERE v.n = walk.n + 1 AND debt_counter < 3
)
SELECT * EXCLUDE (n), debt_counter = 3 AS eliminated FROM walk
