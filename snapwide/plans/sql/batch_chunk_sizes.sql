-- Rows per 10,000-row chunk of the snapshot and each chunk's lane.
WITH n AS (SELECT count(*) AS rows FROM ({position_base_join}) b),
c AS (SELECT CAST(k AS BIGINT) AS batch_sub_id FROM n, range(1, CAST(ceil(n.rows / 10000) AS BIGINT) + 1) t(k))
SELECT c.batch_sub_id, c.batch_sub_id % 8 + 1 AS batch_id,
       CAST(least(10000, n.rows - 10000 * (c.batch_sub_id - 1)) AS BIGINT) AS row_count
FROM c, n
