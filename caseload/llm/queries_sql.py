"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

URL_VERDICTS = r"""
WITH sites(action, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), patterns(pattern, regex) AS (
    SELECT word, '(^|[^A-Za-z0-9])(?i:' || word || ')($|[^A-Za-z0-9])'
    FROM unnest(['casino', 'bets', 'poker', 'pills', 'viagra', 'porn', 'xxx']) words(word)
    UNION ALL
    SELECT '/wp-admin/*.php', '(?is:/wp-admin/.*\.php)($|[^A-Za-z0-9])'
), urls AS (
    SELECT page_id,
           regexp_extract(coalesce(url, ''), '(?s)://(.*)', 1) AS target,
           translate(regexp_extract(target, '^[^/?#]*'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(target, '^[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), fitted AS (
    SELECT u.*,
           (SELECT arg_max(s, length(s.host || s.path)) FROM sites s
            WHERE (u.host = s.host OR ends_with(u.host, '.' || s.host))
              AND starts_with(u.path, s.path)) AS site,
           (SELECT max(pattern) FROM patterns WHERE regexp_matches(u.target, regex)) AS pattern
    FROM urls u
)
SELECT page_id, host, path, site.host || site.path AS rule,
       coalesce(site.action, if(pattern IS NULL, 'allow', 'block')) AS verdict,
       if(site IS NULL, pattern, NULL) AS pattern
FROM fitted
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER same > 1 AS is_revisit,
           first_value(page_id) OVER same AS original
    FROM payloads
    WINDOW same AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, original, NULL) AS refers_to
FROM ranked
"""
