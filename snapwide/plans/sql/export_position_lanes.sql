-- Rows and chunks per lane of the snapshot, from its row count alone.
WITH n AS (SELECT count(*) AS rows FROM ({position_base_join}) b),
c AS (SELECT CAST(k AS BIGINT) AS chunk,
             CAST(least(10000, n.rows - 10000 * (k - 1)) AS BIGINT) AS chunk_rows
      FROM n, range(1, CAST(ceil(n.rows / 10000) AS BIGINT) + 1) t(k))
SELECT chunk % 8 + 1 AS batch_id, CAST(sum(chunk_rows) AS BIGINT) AS row_count,
       count(*) AS chunk_count
FROM c GROUP BY chunk % 8 + 1
