WITH usable AS (
    FROM (SELECT trade_id, unnest(legs, recursive := true) FROM trades)
    WHERE side IN ('origin', 'destination') AND direction IN ('ENVIO', 'RECEPCION')
),
flows AS (
    SELECT trade_id, resource_no, (side = 'origin') = (direction = 'ENVIO') AS outbound,
        sum(if(direction = 'ENVIO', qty, 0)) AS given, sum(if(direction = 'ENVIO', 0, qty)) AS got,
        count(*) AS leg_count, bool_or(direction = 'ENVIO') AS sends
    FROM usable GROUP BY ALL
)
SELECT trade_id, coalesce(sum(given), 0)::DECIMAL(28, 2) AS sent,
    coalesce(sum(got), 0)::DECIMAL(28, 2) AS received,
    coalesce(sum(abs(given - got)), 0)::DECIMAL(28, 2) AS unmatched,
    CASE WHEN len(legs) = 0 THEN 'NO_LEGS'
        WHEN coalesce(sum(leg_count), 0) < len(legs) THEN 'BAD_LEG'
        WHEN unmatched > 0 THEN 'UNBALANCED'
        WHEN kind = 'TRUEQUE' AND count(DISTINCT outbound) FILTER (sends) < 2 THEN 'ONE_WAY'
    END AS problem
FROM trades LEFT JOIN flows USING (trade_id) GROUP BY trade_id, kind, legs
