WITH closing AS ({{open_rounds}}),
held AS (FROM closing JOIN ({{capped_stock}}) USING (game_id)),
due AS (
    SELECT game_id, round_id, country_id, 'output' AS entry_kind, resource_no, building_id,
        NULL::BIGINT AS quota_resource_no, 0::BIGINT AS consumed, amount AS produced,
        0::BIGINT AS debt, if(amount > 0, amount > production_limit, NULL) AS suspended
    FROM held JOIN ({{building_lines}}) USING (game_id, country_id, resource_no)
    JOIN asset_types USING (type_id)
    WHERE list_name = 'outputs' AND family = 'building' AND category = 'produccion'
    UNION ALL
    SELECT game_id, round_id, country_id, 'grant', resource_no, NULL, NULL, 0, 10000, 0,
        10000 > production_limit
    FROM held WHERE kind = 'pbn' AND round_no % 10 = 0
    UNION ALL
    SELECT game_id, round_id, country_id, 'audit', if(m.held, resource_no, NULL), NULL, resource_no,
        consumed, 0, debt, NULL
    FROM ({{missed_quotas}}) m SEMI JOIN closing USING (game_id, round_id)
),
posted AS (
    SELECT json_array(
        game_id, round_id, country_id, entry_kind, resource_no, building_id, quota_resource_no
    )::VARCHAR AS posting FROM ledger
),
fresh AS (
    FROM due WHERE json_array(
        game_id, round_id, country_id, entry_kind, resource_no, building_id, quota_resource_no
    )::VARCHAR NOT IN (FROM posted)
),
last_three AS (
    SELECT game_id, round_id FROM rounds WHERE round_no % 10 = 0
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY round_no DESC) <= 3
),
in_default AS (
    SELECT game_id, country_id, resource_no
    FROM (FROM ledger UNION ALL BY NAME FROM fresh) JOIN last_three USING (game_id, round_id)
    WHERE debt > 0 GROUP BY ALL HAVING count(DISTINCT round_id) = 3
)
FROM fresh
UNION ALL
SELECT DISTINCT game_id, round_id, country_id, 'expulsion', NULL, NULL, NULL, 0, 0, 0, NULL::BOOLEAN
FROM held JOIN in_default USING (game_id, country_id, resource_no)
JOIN ({{classify_basic_resources}}) USING (game_id, resource_no)
SEMI JOIN countries USING (game_id, country_id)
WHERE round_no % 10 = 0
    AND json_array(game_id, round_id, country_id, 'expulsion', NULL, NULL, NULL)::VARCHAR
        NOT IN (FROM posted)
