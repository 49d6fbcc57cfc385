-- Position rows whose main advisor's record is not exactly '1'.
SELECT b.client_id, b.main_serv_id, s.rec_status,
       count(*) AS position_rows
FROM ({position_base_join}) b JOIN staff s ON b.main_serv_id = s.user_id
WHERE s.rec_status IS DISTINCT FROM '1'
GROUP BY b.client_id, b.main_serv_id, s.rec_status
