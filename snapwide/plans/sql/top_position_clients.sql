-- The 100 clients with most position rows, ties by smaller id.
WITH per AS (SELECT client_id, count(*) AS position_rows,
                    count(DISTINCT fund_account) AS accounts
             FROM ({position_base_join}) b GROUP BY client_id)
SELECT CAST(row_number() OVER (ORDER BY position_rows DESC, client_id) AS INTEGER) AS rank,
       client_id, position_rows, accounts
FROM per ORDER BY position_rows DESC, client_id LIMIT 100
