SELECT DISTINCT t.game_id, a.country_id, b.country_id AS partner_id
FROM (
    SELECT game_id, origin_id AS one, destination_id AS other FROM trades
    UNION SELECT game_id, destination_id, origin_id FROM trades) t
JOIN countries a ON a.game_id = t.game_id AND a.country_id = one
JOIN countries b ON b.game_id = t.game_id AND b.country_id = other
