-- Positioned clients with listed holdings rows dated before the latest
-- position date, and the position rows those rows yield.
WITH p AS (SELECT client_id, count(*) AS profile_rows FROM ({client_account_profile}) y GROUP BY client_id),
day AS (SELECT CAST(CAST(max(init_date) AS DATE) AS TIMESTAMP) AS d FROM holdings),
s AS (SELECT h.client_id, h.init_date FROM holdings h, day
      JOIN securities se ON NULLIF(h.stock_code, '') = NULLIF(se.stock_code, '')
      WHERE h.init_date < day.d)
SELECT s.client_id, count(*) AS stale_rows, count(*) * p.profile_rows AS stale_position_rows,
       min(s.init_date) AS oldest_init_date
FROM s JOIN p ON s.client_id = p.client_id
GROUP BY s.client_id, p.profile_rows
