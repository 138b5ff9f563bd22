WITH RECURSIVE legs AS ({{trade_legs}}),
walk AS (
    SELECT trade_id, 0::BIGINT AS leg_no, NULL::DECIMAL(18, 2) AS qty, NULL::VARCHAR AS reject_code,
        0::DECIMAL(18, 2) AS loaded, capacity
    FROM trades LEFT JOIN asset_types ON type_id = transport_id AND family = 'transport'
    UNION ALL
    SELECT trade_id, legs.leg_no, legs.qty,
        CASE WHEN capacity IS NULL THEN 'UNKNOWN_TRANSPORT'
            WHEN loaded + legs.qty > capacity THEN 'CARGO_OVER_CAPACITY' END,
        if(loaded + legs.qty <= capacity, loaded + legs.qty, loaded), capacity
    FROM walk JOIN legs USING (trade_id) WHERE legs.leg_no = walk.leg_no + 1
)
SELECT * EXCLUDE (capacity) FROM walk WHERE leg_no > 0
