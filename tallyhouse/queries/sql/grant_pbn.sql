FROM ({{audit_round}}) WHERE entry_kind = 'grant'
