-- The 60-column snapshot: base rows numbered 1..N in the order of all 17
-- base columns (NULLs first), 10,000-row chunks dealt into 8 lanes, the
-- client's team strings, the audit stamp and typed NULL placeholders.
WITH base AS ({position_base_join}),
teams AS ({service_team_rollup}),
numbered AS (
  SELECT b.*, row_number() OVER (ORDER BY
      b.client_id NULLS FIRST, b.fund_account NULLS FIRST, b.client_org_id NULLS FIRST,
      b.open_date NULLS FIRST, b.client_name NULLS FIRST, b.client_telephone NULLS FIRST,
      b.client_email NULLS FIRST, b.client_org_name NULLS FIRST,
      b.main_serv_org_id NULLS FIRST, b.main_serv_org_name NULLS FIRST,
      b.main_serv_id NULLS FIRST, b.main_serv_hrid NULLS FIRST, b.main_serv_name NULLS FIRST,
      b.main_serv_telephone NULLS FIRST, b.is_available NULLS FIRST,
      b.product_code NULLS FIRST, b.product_name NULLS FIRST) AS elasticsearch_id
  FROM base b)
SELECT n.client_id, n.fund_account, n.client_org_id, n.open_date, n.client_name,
       n.client_telephone, n.client_email, n.client_org_name, n.main_serv_org_id,
       n.main_serv_org_name, n.main_serv_id, n.main_serv_hrid, n.main_serv_name,
       n.main_serv_telephone, n.is_available, n.product_code, n.product_name,
       t.user_id_str, t.login_id_str, t.user_name_str,
       CAST(NULL AS DECIMAL(19,2)) AS quota_1, CAST(NULL AS DECIMAL(19,2)) AS quota_2,
       CAST(NULL AS DECIMAL(19,2)) AS quota_3, CAST(NULL AS DECIMAL(19,2)) AS quota_4,
       CAST(NULL AS DECIMAL(19,2)) AS quota_5, CAST(NULL AS DECIMAL(19,2)) AS quota_6,
       CAST(NULL AS DECIMAL(19,2)) AS quota_7, CAST(NULL AS DECIMAL(19,2)) AS quota_8,
       CAST(NULL AS DECIMAL(19,2)) AS quota_9, CAST(NULL AS DECIMAL(19,2)) AS quota_10,
       CAST(NULL AS VARCHAR) AS quota_name_1, CAST(NULL AS VARCHAR) AS quota_name_2,
       CAST(NULL AS VARCHAR) AS quota_name_3, CAST(NULL AS VARCHAR) AS quota_name_4,
       CAST(NULL AS VARCHAR) AS quota_name_5, CAST(NULL AS VARCHAR) AS quota_name_6,
       CAST(NULL AS VARCHAR) AS quota_name_7, CAST(NULL AS VARCHAR) AS quota_name_8,
       CAST(NULL AS VARCHAR) AS quota_name_9, CAST(NULL AS VARCHAR) AS quota_name_10,
       CAST(NULL AS VARCHAR) AS extend_value_1, CAST(NULL AS VARCHAR) AS extend_value_2,
       CAST(NULL AS VARCHAR) AS extend_value_3, CAST(NULL AS VARCHAR) AS extend_value_4,
       CAST(NULL AS VARCHAR) AS extend_value_5, CAST(NULL AS VARCHAR) AS extend_key_1,
       CAST(NULL AS VARCHAR) AS extend_key_2, CAST(NULL AS VARCHAR) AS extend_key_3,
       CAST(NULL AS VARCHAR) AS extend_key_4, CAST(NULL AS VARCHAR) AS extend_key_5,
       '1' AS operate_type,
       {lane_expr} AS batch_id,
       CAST(n.elasticsearch_id AS BIGINT) AS elasticsearch_id,
       CAST(NULL AS VARCHAR) AS elasticsearch_tag, CAST(NULL AS VARCHAR) AS elasticsearch_tag_name,
       TIMESTAMP '{run_ts}' AS create_time, TIMESTAMP '{run_ts}' AS update_time,
       CAST(ceil(n.elasticsearch_id / {chunk_size}) AS BIGINT) AS batch_sub_id,
       CAST(NULL AS VARCHAR) AS extend_value_6, CAST(NULL AS VARCHAR) AS extend_key_6
FROM numbered n LEFT JOIN teams t ON n.client_id = t.client_id
