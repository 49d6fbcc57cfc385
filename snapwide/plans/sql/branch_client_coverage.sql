-- Per known branch: clients with an account there, and those with positions through it.
WITH reg AS (SELECT a.branch_no AS client_org_id, o.organization_name AS client_org_name,
                    count(DISTINCT r.client_id) AS registered_clients
             FROM client_roster r JOIN fund_accounts a ON r.client_id = a.client_id
             JOIN organizations o ON a.branch_no = o.organization_id
             GROUP BY a.branch_no, o.organization_name),
pos AS (SELECT client_org_id, count(DISTINCT client_id) AS positioned_clients
        FROM ({position_base_join}) b GROUP BY client_org_id)
SELECT reg.client_org_id, NULLIF(reg.client_org_name, '') AS client_org_name, reg.registered_clients,
       coalesce(pos.positioned_clients, 0) AS positioned_clients
FROM reg LEFT JOIN pos ON reg.client_org_id = pos.client_org_id
