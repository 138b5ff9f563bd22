SELECT *, (sum(produced - consumed) OVER so_far)::BIGINT AS running_net,
    (sum(debt) OVER so_far)::BIGINT AS running_debt
FROM (
    SELECT game_id, country_id, resource_no, round_no,
        sum(if(entry_kind = 'audit', 0, consumed))::BIGINT AS consumed,
        sum(produced)::BIGINT AS produced, sum(debt)::BIGINT AS debt
    FROM ledger JOIN rounds USING (game_id, round_id)
    WHERE country_id IS NOT NULL AND resource_no IS NOT NULL AND round_no IS NOT NULL GROUP BY ALL)
WINDOW so_far AS (PARTITION BY game_id, country_id, resource_no ORDER BY round_no)
