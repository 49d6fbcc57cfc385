-- Teams whose every member has a NULL or empty login.
WITH t AS ({service_team_rollup}),
m AS (SELECT r.client_id, count(*) AS member_rows
      FROM service_relations r JOIN staff s ON r.user_id = s.user_id
      WHERE r.user_relatype = '2' AND s.rec_status = '1' GROUP BY r.client_id)
SELECT t.client_id, m.member_rows, t.user_id_str
FROM t JOIN m ON t.client_id = m.client_id WHERE t.login_id_str = '||'
