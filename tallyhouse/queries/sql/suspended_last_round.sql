SELECT game_id, country_id, resource_no, round_id, count(*) AS entry_count FROM ledger l
WHERE suspended AND round_id = (SELECT max(round_id) FROM rounds r WHERE r.game_id = l.game_id)
GROUP BY ALL
