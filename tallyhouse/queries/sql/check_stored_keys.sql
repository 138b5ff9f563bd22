WITH in_games(table_name, column_name, game_id) AS (
    SELECT 'countries', 'game_id', game_id FROM countries
    UNION ALL SELECT 'game_resources', 'game_id', game_id FROM game_resources
    UNION ALL SELECT 'rounds', 'game_id', game_id FROM rounds
    UNION ALL SELECT 'stock', 'game_id', game_id FROM stock
    UNION ALL SELECT 'ledger', 'game_id', game_id FROM ledger
    UNION ALL SELECT 'buildings', 'game_id', game_id FROM buildings
    UNION ALL SELECT 'trades', 'game_id', game_id FROM trades
    UNION ALL SELECT 'requests', 'game_id', game_id FROM requests
    UNION ALL SELECT 'messages', 'chat_id', chat_id FROM messages
),
to_countries(table_name, column_name, game_id, country_id) AS (
    SELECT 'stock', 'country_id', game_id, country_id FROM stock
    UNION ALL SELECT 'ledger', 'country_id', game_id, country_id FROM ledger
    UNION ALL SELECT 'buildings', 'country_id', game_id, country_id FROM buildings
    UNION ALL SELECT 'trades', party, game_id, id
    FROM (UNPIVOT trades ON origin_id, destination_id, carrier_id INTO NAME party VALUE id)
    UNION ALL SELECT 'requests', party, game_id, id
    FROM (UNPIVOT requests ON country_id, destination_id, carrier_id INTO NAME party VALUE id)
),
lists(table_name, list_name, game_id, numbers) AS (
    SELECT 'buildings', list_name, game_id, [line.resource_no FOR line IN lines]
    FROM (UNPIVOT buildings ON initial_costs, upkeep_costs, outputs INTO NAME list_name VALUE lines)
    UNION ALL SELECT 'trades', 'legs', game_id, [leg.resource_no FOR leg IN legs] FROM trades
    UNION ALL SELECT 'messages', 'content.proposal.offered', chat_id,
        [item.resource_no FOR item IN content.proposal.offered] FROM messages
    UNION ALL SELECT 'messages', 'content.proposal.requested', chat_id,
        [item.resource_no FOR item IN content.proposal.requested] FROM messages
),
to_resources(table_name, column_name, game_id, resource_no) AS (
    SELECT 'stock', 'resource_no', game_id, resource_no FROM stock
    UNION ALL SELECT 'ledger', good, game_id, id
    FROM (UNPIVOT ledger ON resource_no, quota_resource_no INTO NAME good VALUE id)
    UNION ALL SELECT 'requests', good, game_id, id
    FROM (UNPIVOT requests ON give_resource_no, take_resource_no INTO NAME good VALUE id)
    UNION ALL SELECT table_name, list_name || '.resource_no', game_id,
        unnest(list_distinct(numbers)) FROM lists
),
dangling(table_name, column_name, parent_table, game_id, value) AS (
    SELECT table_name, column_name, 'games', game_id, game_id
    FROM in_games ANTI JOIN games USING (game_id)
    UNION ALL SELECT table_name, column_name, 'countries', game_id, country_id::VARCHAR
    FROM to_countries ANTI JOIN countries USING (game_id, country_id)
    UNION ALL SELECT table_name, column_name, 'game_resources', game_id, resource_no::VARCHAR
    FROM to_resources ANTI JOIN game_resources USING (game_id, resource_no)
    UNION ALL SELECT 'ledger', 'round_id', 'rounds', game_id, round_id::VARCHAR
    FROM ledger ANTI JOIN rounds USING (game_id, round_id)
)
SELECT *, count(*) AS row_count FROM dangling
WHERE game_id IS NOT NULL AND value IS NOT NULL GROUP BY ALL
