WITH verdicts AS (
    SELECT game_id, country_id, resource_no, round_no,
        EXISTS (FROM ledger l WHERE l.game_id = s.game_id AND l.round_id = r.round_id
            AND l.country_id = s.country_id AND l.resource_no = s.resource_no AND debt > 0)
                AS in_debt
    FROM stock s LEFT JOIN (
        FROM rounds JOIN games USING (game_id) WHERE round_no % 10 = 0 AND round_no <= current_turn
    ) r USING (game_id)
)
SELECT game_id, country_id, resource_no,
    list_position(list_append(list(in_debt ORDER BY round_no DESC), false), false)::BIGINT - 1
        AS streak,
    max(round_no) AS latest_checkpoint
FROM verdicts GROUP BY ALL
