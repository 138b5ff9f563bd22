SELECT DISTINCT seq, CASE
    WHEN give_qty IS NULL OR take_qty IS NULL THEN 'MISSING_FIELD'
    WHEN capacity IS NULL THEN 'UNKNOWN_TRANSPORT'
    WHEN give_qty + take_qty > capacity THEN 'LOAD_OVER_CAPACITY'
    WHEN NOT EXISTS (FROM stock s WHERE s.game_id = r.game_id AND s.country_id = r.country_id
        AND resource_no = give_resource_no AND qty >= give_qty) THEN 'ORIGIN_SHORT'
    WHEN NOT EXISTS (FROM stock s WHERE s.game_id = r.game_id AND s.country_id = destination_id
        AND resource_no = take_resource_no AND qty >= take_qty) THEN 'DESTINATION_SHORT'
    WHEN country_id = destination_id THEN 'SAME_COUNTRY'
    WHEN carrier_id IS NOT NULL AND NOT EXISTS (FROM countries c
        WHERE c.game_id = r.game_id AND c.country_id = carrier_id) THEN 'UNKNOWN_CARRIER'
    WHEN give_qty > capacity OR 2 * give_qty > capacity OR 2 * give_qty + take_qty > capacity
        OR 2 * give_qty + 2 * take_qty > capacity THEN 'CARGO_OVER_CAPACITY'
    WHEN give_resource_no = take_resource_no THEN 'SAME_RESOURCE' END AS reject_code
FROM requests r LEFT JOIN asset_types t ON t.type_id = transport_id AND family = 'transport'
WHERE kind = 'barter'
