"""DuckDB reference queries for identity clustering and fuzzy matching."""

from caseload.sql_fragments import phone, parse_date

CLIENT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE records(node, raw_phone, raw_email, person) AS (
    SELECT 'submission:' || id, phone_number, email, 'person:' || person_id FROM submissions
    UNION ALL SELECT 'person:' || id, phone, email_or_alt_email, NULL FROM people
    UNION ALL
    SELECT 'matter:' || id, client_phone_number, client_email, 'person:' || client_legacy_id
    FROM matters
),
contacts AS (
    FROM (SELECT node, {phone("raw_phone")} AS contact FROM records
          UNION ALL
          SELECT node, lower(trim(raw_email, ' ')) FROM records WHERE contains(raw_email, '@'))
    QUALIFY count(*) OVER (PARTITION BY contact) <= 20
),
pointers AS (SELECT node, person FROM records WHERE person IN (SELECT node FROM records)),
links(a, b) AS MATERIALIZED (
    SELECT DISTINCT * FROM (
        SELECT one.node, other.node FROM contacts one JOIN contacts other USING (contact)
        UNION ALL SELECT node, person FROM pointers
        UNION ALL SELECT person, node FROM pointers)
),
reachable(node, other) AS (
    SELECT node, node FROM records
    UNION
    SELECT node, b FROM reachable JOIN links ON a = other
)
SELECT node, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY node
"""


def _normalize_name(expr: str) -> str:
    return f"nullif(regexp_replace(lower(trim({expr}, ' ')), ' +', ' ', 'g'), '')"


# DuckDB computes edit distance in bytes, so first map each pair's characters to single-byte ones.
FUZZY_CLIENT_MATCHES = f"""
WITH pairs AS (
    SELECT m.id AS matter_id, p.id AS person_id,
           client_legacy_id IS NOT DISTINCT FROM p.id::VARCHAR AS already_linked,
           {_normalize_name("client_full_name")} AS a, {_normalize_name("full_name")} AS b,
           array_to_string(list_distinct(regexp_extract_all(a || b, '(?s).')), '') AS used,
           array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS single_bytes
    FROM matters m JOIN people p ON client_dob = {parse_date("date_of_birth")}
)
SELECT matter_id, person_id,
       levenshtein(translate(a, used, single_bytes), translate(b, used, single_bytes))::INT
           AS distance,
       already_linked
FROM pairs WHERE distance <= 2
"""
