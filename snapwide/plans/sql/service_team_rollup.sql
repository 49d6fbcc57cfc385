-- Per client, '|'-wrapped member ids, logins and names ordered by user id;
-- NULL logins and names are skipped, an all-NULL list gives '||'.
WITH pairs AS (
  SELECT r.client_id, r.user_id, NULLIF(s.login_id, '') AS login_id,
         NULLIF(s.user_name, '') AS user_name
  FROM service_relations r JOIN staff s ON r.user_id = s.user_id
  WHERE r.user_relatype = '2' AND s.rec_status = '1')
SELECT client_id,
       '|' || string_agg(CAST(user_id AS VARCHAR), '|' ORDER BY user_id) || '|' AS user_id_str,
       '|' || coalesce(string_agg(login_id, '|' ORDER BY user_id, login_id), '') || '|' AS login_id_str,
       '|' || coalesce(string_agg(user_name, '|' ORDER BY user_id, user_name), '') || '|' AS user_name_str
FROM pairs GROUP BY client_id
