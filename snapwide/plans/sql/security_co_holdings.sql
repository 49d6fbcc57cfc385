WITH held AS (
  SELECT DISTINCT client_id, stock_code AS code FROM holdings
  WHERE client_id IS NOT NULL AND stock_code <> '' AND stock_code IN (SELECT stock_code FROM securities WHERE stock_code IS NOT NULL)),
holders AS (SELECT code, count(*) AS clients FROM held GROUP BY code),
pairs AS (
  SELECT a.code AS code_a, b.code AS code_b, count(*) AS joint_clients
  FROM held a JOIN held b ON a.client_id = b.client_id AND a.code < b.code GROUP BY a.code, b.code)
SELECT code_a, code_b, a.clients AS clients_a, b.clients AS clients_b, joint_clients,
       CAST(joint_clients AS DOUBLE) * (SELECT count(DISTINCT client_id) FROM held) / (CAST(a.clients AS DOUBLE) * b.clients) AS lift
FROM pairs JOIN holders a ON a.code = code_a JOIN holders b ON b.code = code_b
