WITH cleaned AS (
    SELECT url, regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
        '(?is)(<script\b[^>]*>).*?(</script\s*>)', '\1\2', 'g') AS h
    FROM listing_pages
),
tags AS (
    SELECT url, list_filter(regexp_extract_all(h, '(?is)<a(?:\s[^>]*)?>'),
        lambda t: regexp_matches(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*'')')) AS anchors
    FROM cleaned
),
links AS (
    SELECT url, CAST(pos AS INTEGER) AS position,
        CASE WHEN regexp_matches(tag, '(?is)\shref\s*=\s*"')
             THEN regexp_extract(tag, '(?is)\shref\s*=\s*"([^"]*)"', 1)
             ELSE regexp_extract(tag, '(?is)\shref\s*=\s*''([^'']*)''', 1) END AS href
    FROM (SELECT url, unnest(anchors) AS tag, unnest(range(1, len(anchors) + 1)) AS pos FROM tags) e
),
roots AS (
    SELECT p.url FROM listing_pages p
    WHERE NOT EXISTS (SELECT 1 FROM listing_pages q WHERE NOT starts_with(q.url, p.url))
),
years AS (
    SELECT l.url AS root, max(CAST(substr(l.href, 1, 4) AS INTEGER)) AS ano
    FROM links l JOIN roots r ON l.url = r.url
    WHERE regexp_full_match(l.href, '[0-9]{4}/')
    GROUP BY l.url
),
year_pages AS (
    SELECT p.url, TRY_CAST(substr(p.url, length(y.root) + 1, 4) AS INTEGER) AS ano
    FROM listing_pages p JOIN years y ON starts_with(p.url, y.root)
    WHERE regexp_full_match(substr(p.url, length(y.root) + 1), '[0-9]{4}/')
      AND TRY_CAST(substr(p.url, length(y.root) + 1, 4) AS INTEGER) BETWEEN y.ano - 10 AND y.ano
),
archives AS (
    SELECT l.url || l.href AS url, CAST(yp.ano AS VARCHAR) AS ano, substr(l.href, 1, 2) AS trimestre,
        l.href AS file_name, yp.ano AS y, l.position AS p
    FROM links l JOIN year_pages yp ON l.url = yp.url
    WHERE suffix(l.href, '.zip')
)
SELECT CAST(row_number() OVER (ORDER BY y DESC, p DESC) AS INTEGER) AS position, url, ano, trimestre, file_name
FROM archives ORDER BY y DESC, p DESC LIMIT 3
