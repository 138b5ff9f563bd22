SELECT game_id, round_id, country_id, entry_kind, resource_no, building_id, quota_resource_no,
    min(entry_id) AS first_entry_id, count(*) AS entry_count,
    list_sum(list(consumed ORDER BY entry_id)[2:])::BIGINT AS excess_consumed,
    list_sum(list(produced ORDER BY entry_id)[2:])::BIGINT AS excess_produced,
    list_sum(list(debt ORDER BY entry_id)[2:])::BIGINT AS excess_debt
FROM ledger WHERE entry_kind IN ('output', 'grant', 'audit', 'charge', 'expulsion')
    AND game_id IS NOT NULL AND round_id IS NOT NULL AND country_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
