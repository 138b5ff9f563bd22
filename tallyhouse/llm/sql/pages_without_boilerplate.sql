-- Decodes only the eight most common character references.
WITH marked AS (
    SELECT page_id,
        nullif(lower(regexp_extract(url, '^(?:\w+:)?//(?:[^/?#]*@)?([^/?#:]+)', 1)), '') AS host,
        html.regexp_replace('(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>', '', 'g')
            .regexp_replace(
                '(?i)</?(address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|footer'
                || '|form|h[1-6]|header|hr|li|main|nav|ol|option|p|pre|section|table|td|th|title'
                || '|tr|ul)\b[^<>]*>', chr(1), 'g')
            .regexp_replace('<[/!?a-zA-Z][^<>]*>', '', 'g') AS text
    FROM pages
),
visible AS (
    SELECT page_id, host, count(*) OVER (PARTITION BY host) AS host_pages,
        text.regexp_replace('\x01(\s*\x01)*', chr(10), 'g')
            .replace('&nbsp;', ' ').replace('&copy;', '©').replace('&middot;', '·')
            .replace('&quot;', '"').replace('&#39;', '''').replace('&lt;', '<')
            .replace('&gt;', '>').replace('&amp;', '&').trim(E' \t\r\n')
            .string_split(chr(10)) AS lines
    FROM marked
),
lines AS (
    SELECT page_id, host, host_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM visible
),
cores AS (
    SELECT *, trim(line, E' \t\r') AS core FROM lines
),
line_sets AS (
    SELECT page_id, dense_rank() OVER (ORDER BY list_sort(list(DISTINCT core))) AS line_set
    FROM cores WHERE core <> '' GROUP BY page_id
),
counted AS (
    SELECT *, count(DISTINCT page_id) OVER (PARTITION BY host, core) AS n_pages,
        count(DISTINCT line_set) OVER (PARTITION BY host, core) AS n_different
    FROM cores LEFT JOIN line_sets USING (page_id)
),
kept AS (
    SELECT page_id, string_agg(line, chr(10) ORDER BY place) AS rest, count(*) AS n_kept
    FROM counted WHERE core = '' OR n_different < 2 OR n_pages / host_pages <= 0.02 GROUP BY ALL
)
SELECT page_id, host, if(lines IS NULL, NULL, coalesce(rest, '')) AS text,
    coalesce(len(lines), 0) AS n_lines, n_lines - coalesce(n_kept, 0) AS n_dropped
FROM visible LEFT JOIN kept USING (page_id)
