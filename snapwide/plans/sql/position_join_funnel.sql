-- Row counts after each cumulative join stage.
WITH info AS (SELECT client_id FROM client_info),
s1 AS (SELECT r.client_id, a.branch_no FROM client_roster r JOIN fund_accounts a ON r.client_id = a.client_id),
s2 AS (SELECT s1.* FROM s1 JOIN client_info i ON s1.client_id = i.client_id),
s3 AS (SELECT s2.* FROM s2 JOIN organizations o ON s2.branch_no = o.organization_id),
s4 AS (SELECT s3.*, ad.main_servuserid FROM s3 JOIN client_advisor ad ON s3.client_id = ad.client_id),
s5 AS (SELECT s4.* FROM s4 JOIN staff s ON s4.main_servuserid = s.user_id),
s6 AS (SELECT s5.* FROM s5 JOIN client_status st ON s5.client_id = st.client_id),
s7 AS (SELECT s6.*, NULLIF(h.stock_code, '') AS stock_code FROM s6 JOIN holdings h ON s6.client_id = h.client_id),
s8 AS (SELECT s7.* FROM s7 JOIN securities se ON s7.stock_code = NULLIF(se.stock_code, ''))
SELECT * FROM (VALUES
  (1, 'accounts', (SELECT count(*) FROM s1)), (2, 'contact', (SELECT count(*) FROM s2)),
  (3, 'branch', (SELECT count(*) FROM s3)), (4, 'advisor_id', (SELECT count(*) FROM s4)),
  (5, 'advisor', (SELECT count(*) FROM s5)), (6, 'status', (SELECT count(*) FROM s6)),
  (7, 'holdings', (SELECT count(*) FROM s7)), (8, 'securities', (SELECT count(*) FROM s8))
) t(stage, stage_name, row_count)
