-- Per main advisor of the position rows: distinct clients, accounts, rows.
SELECT main_serv_id, main_serv_name, count(DISTINCT client_id) AS clients,
       count(DISTINCT fund_account) AS accounts, count(*) AS position_rows
FROM ({position_base_join}) b GROUP BY main_serv_id, main_serv_name
