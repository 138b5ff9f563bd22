-- Common table expressions: the declared schema, and one typed cell per dump line and column.
-- S is text, N an integer, D a decimal and T a time, each with its size. * marks the primary key,
-- ! other required columns, = a default, + the unique key, > a parent table and () allowed values.
declared(source, layout) AS (VALUES
    ('users', 'alias S50*, name S100!, email S100!+, registered_at T!=, nationality S100!,
        phone S50, gender S50, password_hash S100'),
    ('players', 'alias S50*>users'),
    ('admins', 'alias S50*>users'),
    ('games', 'game_id S80*, created_at T!=, current_turn N2, name S50!'),
    ('countries', 'country_id N5*, debt_counter N1!, status S100!, game_id S80*+>games,
        name S100!, capital S100!+, area_km2 N10!=, city_blocks N='),
    ('memberships', 'alias S50*>players, game_id S80*>games, turn_order N2!=, joined_at T!=,
        country_id N5!>countries'),
    ('achievements', 'achievement_no N5*, country_id N5*>countries, game_id S80*, name S100!,
        description S500!, reward S200!=, completed_at T!'),
    ('catalog', 'resource_no N5*, game_id S80*>games, name S100!,
        kind S20(consumo|construccion|pbn), production_limit N10!=, base_output N10!='),
    ('stock', 'resource_no N5*>catalog, country_id N5*>countries, game_id S80*, qty N10!='),
    ('rounds', 'round_id N5*, game_id S80*+>games, round_no N2=+, started_at T=, ended_at T'),
    ('ledger', 'entry_id N*, resource_no N5>stock, country_id N5, game_id S80, round_id N5>rounds,
        consumed N10!=, produced N10!=, debt N10!=, suspended S1(S|N), reduced S1(S|N), note S500'),
    ('transports', 'transport_id N5*, kind S20(barco|tren|avion), capacity N10!='),
    ('trades', 'trade_id N*, game_id S80>games, origin_id N5>countries,
        destination_id N5>countries, transport_id N5>transports, carrier_id N5>countries,
        traded_at T=, kind S20(COMPRA|VENTA|TRUEQUE)'),
    ('trade_legs', 'trade_id N*>trades, resource_no N5*>stock, country_id N5*, game_id S80*,
        qty D8!=, direction S20(ENVIO|RECEPCION)'),
    ('building_types', 'type_id N5*, name S100!, description S500!,
        category S50(transporte|produccion|fabrica|urbano), max_units N10'),
    ('buildings', 'building_id N*, country_id N5>countries, game_id S80,
        type_id N5>building_types'),
    ('initial_costs', 'building_id N*>buildings, resource_no N5*>stock, country_id N5*,
        game_id S80*, qty N10!='),
    ('upkeep_costs', 'building_id N*>buildings, resource_no N5*>stock, country_id N5*,
        game_id S80*, qty N10!='),
    ('building_outputs', 'building_id N*>buildings, resource_no N5*>stock, country_id N5*,
        game_id S80*, qty N10!=')
),
fields AS (
    SELECT source, place, split_part(part, ' ', 1) AS column_name,
        split_part(part, ' ', 2)[1] AS kind,
        try_cast(regexp_extract(part, ' .(\d+)', 1) AS BIGINT) AS size,
        contains(part, '*') AS in_primary, contains(part, '+') AS in_unique,
        regexp_matches(part, '[*!]') AS required, contains(part, '=') AS has_default,
        nullif(regexp_extract(part, '>(\w+)', 1), '') AS parent_source,
        string_split(nullif(regexp_extract(part, '\((.*)\)', 1), ''), '|') AS allowed
    FROM declared, unnest(regexp_split_to_array(layout, ',\s+')) WITH ORDINALITY AS p(part, place)
),
objects AS (
    SELECT line_id, source, body FROM dump_lines
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
written AS (
    SELECT line_id, fields.*, NOT list_contains(json_keys(body), column_name) AS omitted,
        CASE WHEN omitted AND has_default THEN if(kind = 'T', '2025-07-01 00:00:00', '0')
            ELSE nullif(json_extract_string(body, '$.' || column_name), '') END AS text
    FROM objects JOIN fields USING (source)
),
cells AS (
    SELECT *, CASE
        WHEN kind = 'S' THEN text
        WHEN kind = 'T' THEN if(regexp_full_match(text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?'),
            try_cast(text AS TIMESTAMP)::VARCHAR, NULL)
        WHEN regexp_full_match(text, '-?\d+(\.\d+)?')
            AND length(regexp_replace(text, '\D', '', 'g')) <= 18
        THEN if(kind = 'N', try_cast(text AS DECIMAL(38, 0))::VARCHAR,
            try_cast(text AS DECIMAL(38, 2))::VARCHAR) END AS value
    FROM written
    QUALIFY bool_and(text IS NULL OR value IS NOT NULL) OVER (PARTITION BY line_id)
),
own_keys AS (
    SELECT line_id, source, key_kind, list(value ORDER BY place) AS key
    FROM cells, (VALUES ('primary'), ('unique')) AS kinds(key_kind)
    WHERE if(key_kind = 'primary', in_primary, in_unique)
    GROUP BY ALL HAVING count(value) = count(*)
),
foreign_keys AS (
    SELECT c.line_id, f.column_name, f.source, f.parent_source,
        list(c.value ORDER BY p.place) AS key
    FROM fields f
    JOIN fields p ON p.source = f.parent_source AND p.in_primary
    JOIN cells c ON c.source = f.source
        AND c.column_name = if(p.place = 1, f.column_name, p.column_name)
    GROUP BY ALL HAVING count(c.value) = count(*)
),
broken_rules AS (
    SELECT line_id, source, CASE
        WHEN source = 'rounds' AND v['ended_at']::TIMESTAMP < v['started_at']::TIMESTAMP
            THEN 'ROUND_ENDS_EARLY'
        WHEN source = 'trades' AND v['origin_id'] = v['destination_id'] THEN 'SAME_PARTIES'
        WHEN v['category'] = 'fabrica' AND v['max_units'] IS NULL THEN 'FACTORY_LIMIT'
        WHEN v['category'] != 'fabrica' AND v['max_units'] IS NOT NULL THEN 'FACTORY_LIMIT'
        END AS rule
    FROM (SELECT line_id, source, map(list(column_name), list(value)) AS v FROM cells GROUP BY ALL)
    WHERE rule IS NOT NULL
)
