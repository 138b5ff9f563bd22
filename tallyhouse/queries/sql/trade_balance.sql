SELECT game_id, country_id, resource_no,
    sum(if(direction = 'ENVIO', qty, 0))::DECIMAL(28, 2) AS sent,
    sum(if(direction = 'RECEPCION', qty, 0))::DECIMAL(28, 2) AS received,
    (received - sent)::DECIMAL(28, 2) AS net, count(DISTINCT partner_id) AS partner_count
FROM ({{trade_legs}})
WHERE game_id IS NOT NULL AND country_id IS NOT NULL AND direction IN ('ENVIO', 'RECEPCION')
GROUP BY game_id, country_id, resource_no
