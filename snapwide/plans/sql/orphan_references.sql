-- Referencing values with no target row, and how many rows carry each.
SELECT 'fund_accounts.client_id' AS source, CAST(client_id AS VARCHAR) AS value, count(*) AS row_count
FROM fund_accounts WHERE client_id IS NOT NULL
  AND client_id NOT IN (SELECT client_id FROM client_roster WHERE client_id IS NOT NULL) GROUP BY client_id
UNION ALL
SELECT 'fund_accounts.branch_no', CAST(branch_no AS VARCHAR), count(*)
FROM fund_accounts WHERE branch_no IS NOT NULL
  AND branch_no NOT IN (SELECT organization_id FROM organizations WHERE organization_id IS NOT NULL) GROUP BY branch_no
UNION ALL
SELECT 'client_advisor.main_servuserid', CAST(main_servuserid AS VARCHAR), count(*)
FROM client_advisor WHERE main_servuserid IS NOT NULL
  AND main_servuserid NOT IN (SELECT user_id FROM staff WHERE user_id IS NOT NULL) GROUP BY main_servuserid
UNION ALL
SELECT 'service_relations.user_id', CAST(user_id AS VARCHAR), count(*)
FROM service_relations WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM staff WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'holdings.fund_account', CAST(fund_account AS VARCHAR), count(*)
FROM holdings WHERE fund_account IS NOT NULL
  AND fund_account NOT IN (SELECT fund_account FROM fund_accounts WHERE fund_account IS NOT NULL) GROUP BY fund_account
UNION ALL
SELECT 'holdings.stock_code', stock_code, count(*)
FROM holdings WHERE stock_code IS NOT NULL
  AND stock_code NOT IN (SELECT stock_code FROM securities WHERE stock_code IS NOT NULL) GROUP BY stock_code
