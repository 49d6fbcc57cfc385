-- Position rows of each position's latest change, unless that removed it.
-- A position is one client, market, stock account and code; ties in time go to
-- the greatest change number, and exact repeats count once.
WITH ranked AS (
  SELECT c.*, row_number() OVER (
           PARTITION BY client_id, exchange_type, stock_account, stock_code
           ORDER BY update_time DESC, change_id DESC) AS place
  FROM holding_changes c),
held AS (SELECT * FROM ranked WHERE place = 1 AND removed <> '1'),
acc AS (SELECT client_id, fund_account, branch_no, open_date FROM fund_accounts),
info AS (SELECT client_id, NULLIF(client_name, '') AS client_name,
                NULLIF(phonecode, '') AS phonecode, NULLIF(email, '') AS email
         FROM client_info),
org AS (SELECT organization_id, NULLIF(organization_name, '') AS organization_name
        FROM organizations),
stf AS (SELECT user_id, NULLIF(login_id, '') AS login_id, NULLIF(user_name, '') AS user_name,
               NULLIF(phonecode, '') AS phonecode FROM staff),
stat AS (SELECT client_id, NULLIF(valid_client, '') AS valid_client FROM client_status),
hold AS (SELECT client_id, NULLIF(stock_code, '') AS stock_code, exchange_type, stock_account,
                current_amount, market_value, update_time FROM held),
sec AS (SELECT NULLIF(stock_code, '') AS stock_code, NULLIF(stock_name, '') AS stock_name
        FROM securities)
SELECT r.client_id, a.fund_account, a.branch_no AS client_org_id, a.open_date,
       i.client_name, i.phonecode AS client_telephone, i.email AS client_email,
       o.organization_name AS client_org_name, o.organization_id AS main_serv_org_id,
       o.organization_name AS main_serv_org_name, ad.main_servuserid AS main_serv_id,
       s.login_id AS main_serv_hrid, s.user_name AS main_serv_name,
       s.phonecode AS main_serv_telephone, st.valid_client AS is_available,
       h.stock_code AS product_code, se.stock_name AS product_name,
       h.exchange_type, h.stock_account, h.current_amount, h.market_value, h.update_time
FROM client_roster r
JOIN acc a ON r.client_id = a.client_id
JOIN info i ON r.client_id = i.client_id
JOIN org o ON a.branch_no = o.organization_id
JOIN client_advisor ad ON r.client_id = ad.client_id
JOIN stf s ON ad.main_servuserid = s.user_id
JOIN stat st ON r.client_id = st.client_id
JOIN hold h ON r.client_id = h.client_id
JOIN sec se ON h.stock_code = se.stock_code
