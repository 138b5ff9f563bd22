WITH {{settlement_steps}}
SELECT game_id, country_id, resource_no, consumed, shortfall, after_charges AS qty
FROM charged WHERE owed IS NOT NULL AND kind = 'consumo'
