SELECT game_id, country_id, resource_no, (ceil(round_no / 10) * 10)::BIGINT AS checkpoint_no,
    sum(consumed)::BIGINT AS consumed, count(*) AS entry_count
FROM ledger JOIN rounds USING (game_id, round_id)
WHERE country_id IS NOT NULL AND resource_no IS NOT NULL AND round_no IS NOT NULL
    AND entry_kind IS DISTINCT FROM 'audit'
GROUP BY ALL
