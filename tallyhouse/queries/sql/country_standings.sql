SELECT *, row_number() OVER (
    PARTITION BY game_id ORDER BY status = 'ACTIVO' DESC, medals DESC, stock_total DESC, country_id
) AS standing
FROM (
    SELECT game_id, country_id, status, len(achievements) AS medals,
        (SELECT coalesce(sum(qty), 0)::BIGINT FROM stock x
            WHERE x.game_id = c.game_id AND x.country_id = c.country_id) AS stock_total,
        (SELECT count(*) FROM buildings x
            WHERE x.game_id = c.game_id AND x.country_id = c.country_id) AS building_count,
        (SELECT count(*) FROM trades x
            WHERE x.game_id = c.game_id AND c.country_id IN (origin_id, destination_id))
            AS trade_count,
        (SELECT coalesce(sum(debt), 0)::BIGINT FROM ledger x
            WHERE x.game_id = c.game_id AND x.country_id = c.country_id) AS debt_total
    FROM countries c)
