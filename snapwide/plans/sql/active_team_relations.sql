-- Team-member relations paired with their active staff record.
SELECT r.client_id, r.user_id, NULLIF(s.login_id, '') AS login_id,
       NULLIF(s.user_name, '') AS user_name
FROM service_relations r JOIN staff s ON r.user_id = s.user_id
WHERE r.user_relatype = '2' AND s.rec_status = '1'
