WITH RECURSIVE unit AS (
  SELECT organization_id, organization_id AS member FROM organizations
  UNION
  SELECT u.organization_id, o.organization_id FROM unit u JOIN organizations o ON o.parent_id = u.member),
accounts AS (SELECT DISTINCT fund_account, client_id, branch_no FROM fund_accounts),
sizes AS (SELECT organization_id, count(*) AS unit_size FROM unit GROUP BY organization_id),
owners AS (
  SELECT organization_id, count(DISTINCT fund_account) AS account_count, count(DISTINCT client_id) AS client_count
  FROM unit JOIN accounts ON branch_no = member GROUP BY organization_id),
assets AS (
  SELECT organization_id, count(*) AS holding_count, sum(market_value) AS market_value
  FROM unit JOIN accounts ON branch_no = member JOIN holdings USING (fund_account) GROUP BY organization_id)
SELECT organization_id, organization_name, unit_size, coalesce(account_count, 0) AS account_count,
       coalesce(client_count, 0) AS client_count, coalesce(holding_count, 0) AS holding_count,
       CAST(coalesce(market_value, 0) AS DECIMAL(29, 2)) AS market_value
FROM organizations JOIN sizes USING (organization_id) LEFT JOIN owners USING (organization_id)
LEFT JOIN assets USING (organization_id)
