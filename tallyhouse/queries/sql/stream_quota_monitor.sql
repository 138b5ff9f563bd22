SELECT game_id, country_id, resource_no, (ceil(round_no / 10) * 10)::BIGINT AS checkpoint_no,
    sum(consumed)::BIGINT AS consumed,
    if(kind = 'pbn', greatest(2000 - sum(consumed), 0), NULL)::BIGINT AS quota_left,
    count(*) FILTER (produced > 0 AND produced > production_limit) AS overproduction_count
FROM ledger JOIN rounds USING (game_id, round_id) JOIN game_resources USING (game_id, resource_no)
WHERE country_id IS NOT NULL AND round_no IS NOT NULL AND entry_kind IS DISTINCT FROM 'audit'
GROUP BY game_id, country_id, resource_no, checkpoint_no, kind
