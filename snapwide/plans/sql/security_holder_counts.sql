-- Per held code of the position rows: distinct clients and rows.
SELECT product_code, count(DISTINCT client_id) AS holder_clients, count(*) AS position_rows
FROM ({position_base_join}) b GROUP BY product_code
