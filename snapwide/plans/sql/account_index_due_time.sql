-- Every account's opening day start plus 1.175 days.
SELECT fund_account, open_date,
       date_trunc('day', open_date) + INTERVAL 101520 SECOND AS due_time
FROM fund_accounts
