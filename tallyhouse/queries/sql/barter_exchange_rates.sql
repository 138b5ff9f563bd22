WITH sent AS (
    FROM ({{trade_legs}}) WHERE kind = 'TRUEQUE' AND direction = 'ENVIO'
    QUALIFY count(*) OVER (PARTITION BY trade_id) = 2
)
SELECT game_id, a.resource_no AS resource_a, b.resource_no AS resource_b, count(*) AS trade_count,
    sum(a.qty)::DECIMAL(28, 2) AS volume_a, sum(b.qty)::DECIMAL(28, 2) AS volume_b,
    volume_b::DOUBLE / volume_a::DOUBLE AS mean_rate,
    median(b.qty::DOUBLE / a.qty::DOUBLE) AS median_rate
FROM sent a JOIN sent b USING (game_id, trade_id)
WHERE a.resource_no < b.resource_no AND a.qty > 0 AND b.qty > 0
GROUP BY game_id, resource_a, resource_b
