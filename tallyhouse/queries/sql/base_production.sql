WITH {{settlement_steps}}
SELECT game_id, country_id, resource_no, after_base AS qty FROM produced
