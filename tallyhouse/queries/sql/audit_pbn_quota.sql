SELECT game_id, round_no, country_id, resource_no, held, consumed, debt,
    EXISTS (FROM ledger l WHERE entry_kind = 'audit' AND l.game_id = m.game_id
        AND l.round_id = m.round_id AND l.country_id = m.country_id
        AND quota_resource_no = m.resource_no) AS posted
FROM ({{missed_quotas}}) m WHERE quota = 'pbn'
