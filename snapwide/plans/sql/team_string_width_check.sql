-- Teams with a string over 1000 UTF-8 bytes; in_result if positioned.
WITH pos AS (SELECT DISTINCT client_id FROM ({position_base_join}) b),
t AS (SELECT client_id, octet_length(encode(user_id_str)) AS user_id_bytes,
             octet_length(encode(login_id_str)) AS login_id_bytes,
             octet_length(encode(user_name_str)) AS user_name_bytes
      FROM ({service_team_rollup}) r)
SELECT t.client_id, t.user_id_bytes, t.login_id_bytes, t.user_name_bytes,
       (p.client_id IS NOT NULL) AS in_result
FROM t LEFT JOIN pos p ON t.client_id = p.client_id
WHERE t.user_id_bytes > 1000 OR t.login_id_bytes > 1000 OR t.user_name_bytes > 1000
