-- Team members listed more than once for a client.
SELECT r.client_id, r.user_id, count(*) AS occurrences
FROM service_relations r JOIN staff s ON r.user_id = s.user_id
WHERE r.user_relatype = '2' AND s.rec_status = '1'
GROUP BY r.client_id, r.user_id HAVING count(*) >= 2
