SELECT game_id, round_no, country_id, quota, resource_no, held, consumed, debt
FROM ({{missed_quotas}}) WHERE quota != 'pbn'
