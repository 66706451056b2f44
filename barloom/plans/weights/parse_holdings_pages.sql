-- SQL has no entity decoder, so this statement covers only the commonest entities.
WITH first_tables AS (
    SELECT *, regexp_extract(html, '(?is)<table[\s>].*?</table\s*>') AS markup,
           regexp_extract_all(markup, '(?is)<tr[\s>].*?</tr\s*>') AS table_rows
    FROM holdings_pages
),
cells AS (
    SELECT page_id, line_no, generate_subscripts(row_cells, 1) AS place, unnest(row_cells) AS cell
    FROM (SELECT page_id, generate_subscripts(table_rows, 1) - 1 AS line_no,
                 regexp_extract_all(unnest(table_rows), '(?is)<t[dh][\s>].*?</t[dh]\s*>') AS row_cells
          FROM first_tables)
),
texts AS (
    SELECT *,
           regexp_replace(cell, '<[^>]*>', '', 'g')
               .replace('&#37;', '%').replace('&nbsp;', ' ').replace('&lt;', '<').replace('&gt;', '>')
               .replace('&amp;', '&').regexp_replace('^\s+|\s+$', '', 'g') AS text
    FROM cells
),
headers AS (
    SELECT page_id, min(place) FILTER (text = 'Symbol') AS symbol_at, min(place) FILTER (text = 'Weight') AS weight_at
    FROM texts
    WHERE line_no = 0 AND cell ILIKE '<th%'
    GROUP BY page_id
),
holdings AS (
    SELECT page_id, line_no, min(text) FILTER (place = symbol_at) AS symbol,
           try_cast(replace(min(text) FILTER (place = weight_at), '%', '') AS DOUBLE) / 100 AS weight
    FROM texts JOIN headers USING (page_id)
    WHERE line_no > 0
    GROUP BY page_id, line_no
    HAVING symbol IS NOT NULL AND isfinite(weight)
),
verdicts AS (
    SELECT page_id, index_id,
           CASE WHEN http_status IS DISTINCT FROM 200 OR html IS NULL THEN 'fetch_failed'
                WHEN markup = '' THEN 'no_table'
                WHEN symbol_at IS NULL OR weight_at IS NULL THEN 'bad_header'
                WHEN len(table_rows) = 1 THEN 'no_rows'
                WHEN coalesce(n_readable, 0) < len(table_rows) - 1 THEN 'bad_weight'
                ELSE 'ok' END AS status
    FROM first_tables
    LEFT JOIN headers USING (page_id)
    LEFT JOIN (SELECT page_id, count(*) AS n_readable FROM holdings GROUP BY page_id) USING (page_id)
)
SELECT verdicts.page_id, coalesce(line_no, 0) AS line_no, index_id, status, symbol, weight
FROM verdicts LEFT JOIN holdings ON verdicts.page_id = holdings.page_id AND status = 'ok'
