-- Stages 1-6 of the position join: client x account enrichment.
WITH info AS (SELECT client_id, NULLIF(client_name, '') AS client_name,
                     NULLIF(phonecode, '') AS phonecode, NULLIF(email, '') AS email
              FROM client_info),
org AS (SELECT organization_id, NULLIF(organization_name, '') AS organization_name
        FROM organizations),
stf AS (SELECT user_id, NULLIF(login_id, '') AS login_id, NULLIF(user_name, '') AS user_name,
               NULLIF(phonecode, '') AS phonecode FROM staff),
stat AS (SELECT client_id, NULLIF(valid_client, '') AS valid_client FROM client_status)
SELECT r.client_id, a.fund_account, a.branch_no AS client_org_id, a.open_date,
       i.client_name, i.phonecode AS client_telephone, i.email AS client_email,
       o.organization_name AS client_org_name, o.organization_id AS main_serv_org_id,
       o.organization_name AS main_serv_org_name, ad.main_servuserid AS main_serv_id,
       s.login_id AS main_serv_hrid, s.user_name AS main_serv_name,
       s.phonecode AS main_serv_telephone, st.valid_client AS is_available
FROM client_roster r
JOIN fund_accounts a ON r.client_id = a.client_id
JOIN info i ON r.client_id = i.client_id
JOIN org o ON a.branch_no = o.organization_id
JOIN client_advisor ad ON r.client_id = ad.client_id
JOIN stf s ON ad.main_servuserid = s.user_id
JOIN stat st ON r.client_id = st.client_id
