WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, step::INTEGER AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS counted(step)
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
applied AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
        regexp_matches(failed, '[_' || left(filter_order, step - 1) || ']') AS gone
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps
),
counted AS (
    SELECT part, filter_order, step, letter,
        sum(if(NOT gone AND NOT fails, n, 0))::BIGINT AS kept,
        sum(if(NOT gone AND fails, n, 0))::BIGINT AS removed,
        sum(if(gone AND fails, n, 0))::BIGINT AS redundant,
        sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
        sum(if(NOT gone AND fails AND quality = 1, n, 0))::BIGINT AS good_lost,
        sum(if(NOT gone AND fails AND toxic = 1, n, 0))::BIGINT AS toxic_lost
    FROM applied GROUP BY ALL
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM counted
