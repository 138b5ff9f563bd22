WITH orders AS (SELECT DISTINCT * FROM requests WHERE kind = 'build'),
judged AS (
    SELECT seq,
        (SELECT min(building_id) FROM buildings b WHERE b.game_id = o.game_id
            AND b.country_id = o.country_id AND b.type_id = o.type_id) AS existing_building_id,
        EXISTS (FROM orders e WHERE e.game_id = o.game_id AND e.country_id = o.country_id
            AND e.type_id = o.type_id AND e.seq < o.seq) AS ordered_before
    FROM orders o
)
SELECT seq,
    if(ordered_before OR existing_building_id IS NOT NULL, 'DUPLICATE_BUILDING', NULL)
        AS reject_code,
    existing_building_id
FROM judged
