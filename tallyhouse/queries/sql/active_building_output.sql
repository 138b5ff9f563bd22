WITH {{settlement_steps}}
SELECT game_id, country_id, resource_no, coalesce(sum(amount), 0)::BIGINT AS output,
    after_buildings AS qty
FROM worked LEFT JOIN (FROM judged WHERE list_name = 'outputs' AND active)
    USING (game_id, country_id, resource_no)
GROUP BY ALL
