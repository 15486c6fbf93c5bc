"""DuckDB reference queries for referral chains, using a recursive CTE of client ancestors."""

from caseload.sql_fragments import total

_ANCESTRY = f"""
WITH RECURSIVE clients AS (
    SELECT client_account_number AS client_number, {total("contract_total")} AS own_value
    FROM matters WHERE client_account_number IS NOT NULL GROUP BY 1
),
referrals AS MATERIALIZED (
    SELECT client_account_number AS client_number,
           first(referred_by_client_number ORDER BY i.created_date NULLS LAST, i.id) AS referrer
    FROM intakes i JOIN matters m ON m.id = i.matter_id
    WHERE referred_by_client_number <> client_account_number
      AND referred_by_client_number IN (SELECT client_number FROM clients)
    GROUP BY 1
),
ancestors(client, ancestor) AS (
    SELECT client_number, client_number FROM clients
    UNION
    SELECT client, referrer FROM ancestors JOIN referrals ON client_number = ancestor
)
"""

REFERRAL_CHAINS = f"""{_ANCESTRY},
chains AS (
    SELECT client AS client_number, count(*) - 1 AS steps,
           min(ancestor) FILTER (ancestor NOT IN (SELECT client_number FROM referrals))
               AS root_client
    FROM ancestors GROUP BY client
)
SELECT client_number, referrer, root_client, if(root_client IS NULL, NULL, steps)::INT AS depth,
       root_client IS NULL AS circular
FROM chains LEFT JOIN referrals USING (client_number)
"""

REFERRAL_DOWNLINE_VALUE = f"""{_ANCESTRY}
SELECT c.client_number, c.own_value,
       (SELECT count(*) FROM referrals WHERE referrer = c.client_number) AS direct_referrals,
       count(client) AS downline_clients, {total("below.own_value")} AS downline_value
FROM clients c
LEFT JOIN (FROM ancestors WHERE client <> ancestor) ON ancestor = c.client_number
LEFT JOIN clients below ON below.client_number = client
GROUP BY c.client_number, c.own_value
"""
