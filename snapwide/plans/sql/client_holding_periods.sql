WITH daily AS (
  SELECT CAST(run_ts AS DATE) AS day, version_id FROM snapshot_versions WHERE published_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(run_ts AS DATE) ORDER BY published_at DESC, version_id DESC) = 1),
numbered AS (SELECT *, lag(day) OVER (ORDER BY day) AS day_before FROM daily),
held AS (SELECT DISTINCT client_id, product_code, day, day_before FROM version_positions JOIN numbered USING (version_id)),
opened AS (
  SELECT *, lag(day) OVER w IS DISTINCT FROM day_before OR day_before IS NULL AS opens FROM held
  WINDOW w AS (PARTITION BY client_id, product_code ORDER BY day)),
runs AS (SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY client_id, product_code ORDER BY day) AS run FROM opened)
SELECT client_id, product_code, min(day) AS first_day, max(day) AS last_day, count(*) AS published_days,
       max(day) = (SELECT max(day) FROM daily) AS is_current
FROM runs GROUP BY client_id, product_code, run
