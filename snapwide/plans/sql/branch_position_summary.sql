-- Per branch of the position rows: distinct clients, accounts, rows.
SELECT client_org_id, client_org_name, count(DISTINCT client_id) AS clients,
       count(DISTINCT fund_account) AS accounts, count(*) AS position_rows
FROM ({position_base_join}) b GROUP BY client_org_id, client_org_name
