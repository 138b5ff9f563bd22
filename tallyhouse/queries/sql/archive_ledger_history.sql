WITH ranked AS (
    SELECT game_id, round_id, round_no,
        round_no >= max(round_no) OVER game - 9 OR round_id = max(round_id) OVER game
            OR round_no % 10 = 0 AND row_number() OVER (
                PARTITION BY game_id, round_no % 10 = 0 ORDER BY round_no DESC) <= 3 AS needed
    FROM rounds WINDOW game AS (PARTITION BY game_id)
)
SELECT game_id, round_id, round_no IS NOT NULL AND NOT needed AS archived, count(*) AS entry_count,
    sum(consumed)::BIGINT AS consumed, sum(produced)::BIGINT AS produced, sum(debt)::BIGINT AS debt
FROM ledger LEFT JOIN ranked USING (game_id, round_id) GROUP BY ALL
