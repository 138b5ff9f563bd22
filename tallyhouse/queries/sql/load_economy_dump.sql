WITH RECURSIVE {{dump_cells}},
screened AS (
    SELECT line_id, source, CASE
        WHEN source NOT IN (SELECT source FROM declared) THEN 'UNKNOWN_SOURCE'
        WHEN line_id NOT IN (SELECT line_id FROM cells) THEN 'UNREADABLE'
        WHEN line_id IN (SELECT line_id FROM cells WHERE required AND value IS NULL)
            THEN 'NULL_VALUE'
        WHEN line_id IN (SELECT line_id FROM cells WHERE NOT list_contains(allowed, value))
            THEN 'BAD_ENUM'
        WHEN line_id IN (SELECT line_id FROM broken_rules) THEN 'ROW_RULE' END AS fault
    FROM dump_lines WHERE source NOT IN ('messages', 'chats')
),
sound_keys AS (FROM own_keys SEMI JOIN (FROM screened WHERE fault IS NULL) USING (line_id)),
repeats AS (
    SELECT line_id FROM sound_keys
    QUALIFY line_id > min(line_id) OVER (PARTITION BY source, key_kind, key)
),
links AS (
    SELECT f.line_id, k.line_id AS parent_line
    FROM foreign_keys f
    LEFT JOIN (FROM sound_keys ANTI JOIN repeats USING (line_id)) k
        ON k.key_kind = 'primary' AND k.source = f.parent_source AND k.key = f.key
),
orphans AS (
    SELECT line_id FROM links WHERE parent_line IS NULL
    UNION
    SELECT links.line_id FROM links JOIN orphans ON orphans.line_id = links.parent_line
)
SELECT line_id, source, coalesce(fault, CASE
    WHEN line_id IN (FROM repeats) THEN 'DUPLICATE_KEY'
    WHEN line_id IN (FROM orphans) THEN 'ORPHAN' ELSE 'LOADED' END) AS outcome
FROM screened
