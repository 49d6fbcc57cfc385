-- Clients with repeated contact or status rows; in_result if positioned.
WITH pos AS (SELECT DISTINCT client_id FROM ({position_base_join}) b),
d AS (SELECT 'client_info' AS lookup, client_id, count(*) AS row_count FROM client_info
      GROUP BY client_id HAVING count(*) >= 2
      UNION ALL
      SELECT 'client_status', client_id, count(*) FROM client_status
      GROUP BY client_id HAVING count(*) >= 2)
SELECT d.lookup, d.client_id, d.row_count, (p.client_id IS NOT NULL) AS in_result
FROM d LEFT JOIN pos p ON d.client_id = p.client_id
