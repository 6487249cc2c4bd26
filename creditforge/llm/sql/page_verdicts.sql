WITH parts AS (
    SELECT
        page_id,
        translate(
            coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), site_rules (verdict, domain, prefix) AS (
    VALUES
        ('allow', 'org', '/'),
        ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'),
        ('block', 'com', '/de/')
), keywords AS (
    SELECT unnest(['casino', 'bets', 'poker', 'adult', 'porn', 'xxx', 'pills', 'ads', 'spam']) AS word
), by_site AS (
    SELECT page_id, domain || prefix AS rule, verdict
    FROM parts
    JOIN site_rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
), by_keyword AS (
    SELECT page_id, '*^' || word || '^*' AS keyword_rule
    FROM parts
    JOIN keywords ON list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)
    WHERE page_id NOT IN (SELECT page_id FROM by_site)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(word) DESC, word DESC) = 1
)
SELECT
    page_id,
    host,
    path,
    rule,
    coalesce(verdict, if(keyword_rule IS NULL, 'allow', 'block')) AS verdict,
    keyword_rule
FROM parts
LEFT JOIN by_site USING (page_id)
LEFT JOIN by_keyword USING (page_id)
