WITH daily AS (
  SELECT CAST(run_ts AS DATE) AS day, version_id FROM snapshot_versions WHERE published_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(run_ts AS DATE) ORDER BY published_at DESC, version_id DESC) = 1)
SELECT client_id, day, count(*) AS position_count, CAST(sum(market_value) AS DECIMAL(29, 2)) AS market_value
FROM version_positions JOIN daily USING (version_id)
GROUP BY client_id, day
