WITH entries AS (
    SELECT l.*, round_no, f.suspended AS is_cause
    FROM ledger l JOIN ({{flag_overproduction}}) f USING (entry_id)
    JOIN rounds USING (game_id, round_id)
),
causes AS (
    SELECT game_id, country_id, resource_no, round_no + 1 AS round_no,
        min(entry_id) AS cause_entry_id, bool_or(suspended IS TRUE) AS flagged
    FROM entries WHERE is_cause GROUP BY ALL
)
SELECT game_id, country_id, resource_no, round_no, count(*) AS entry_count,
    sum(produced)::BIGINT AS produced, cause_entry_id, flagged
FROM entries JOIN causes USING (game_id, country_id, resource_no, round_no)
WHERE produced > 0 GROUP BY ALL
