-- The rates that each page gives. The first card ends where its div tags balance.
WITH from_card AS (
    SELECT page_id, regexp_extract(
        regexp_replace(lower(html), '<!--.*?-->|<script.*?</script>', '', 'gs'),
        '<div[^>]*class=["'']([^"'']* )?card-body( [^"'']*)?["''].*', 0, 's') AS rest
    FROM rate_pages
    WHERE status = 200
), pieces AS (
    SELECT page_id, unnest(string_split(rest, '<')) AS piece,
        generate_subscripts(string_split(rest, '<'), 1) AS place
    FROM from_card
), depths AS (
    SELECT *, sum((piece LIKE 'div%')::INT - (piece LIKE '/div%')::INT)
        OVER (PARTITION BY page_id ORDER BY place) AS depth
    FROM pieces
    WHERE place > 1
), cards AS (
    SELECT page_id, string_agg('<' || piece, '' ORDER BY place) AS card
    FROM (FROM depths QUALIFY min(depth) OVER (PARTITION BY page_id ORDER BY place) > 0)
    GROUP BY page_id
), cells AS (
    SELECT page_id, regexp_extract(
        regexp_extract(card, '<table.*?</table>', 0, 's'), '.*<td[^>]*>(.*?)</td>', 1, 's') AS cell
    FROM cards
)
SELECT
    page_id,
    run_ts,
    try_cast(regexp_extract(regexp_replace(cell, '<[^>]*>|%|&#37;|&nbsp;', '', 'g'),
        '^\s*([+-]?\d+\.?\d*)\s*$', 1) AS DOUBLE) AS scraped_index,
    NOT coalesce(scraped_index BETWEEN 0 AND 20, false) AS used_fallback,
    if(used_fallback, 3.5, scraped_index) AS taux_euribor_3m,
    printf('%.2f', taux_euribor_3m + 1.2)::DOUBLE AS taux_nominal_20ans,
    printf('%.2f', taux_nominal_20ans + 2)::DOUBLE AS taux_usure
FROM rate_pages LEFT JOIN cells USING (page_id)
