-- Per active staff member on teams: distinct clients and relation rows.
SELECT r.user_id, NULLIF(s.user_name, '') AS user_name, count(DISTINCT r.client_id) AS clients,
       count(*) AS relation_rows
FROM service_relations r JOIN staff s ON r.user_id = s.user_id
WHERE r.user_relatype = '2' AND s.rec_status = '1'
GROUP BY r.user_id, NULLIF(s.user_name, '')
