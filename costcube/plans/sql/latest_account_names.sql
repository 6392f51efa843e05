SELECT AccountId, sp AS AccountName FROM (SELECT AccountId, sp, row_number() OVER (PARTITION BY AccountId ORDER BY last DESC, f ASC) AS rn FROM (SELECT AccountId, lower(rtrim(AccountName)) AS f, max(Date) AS last, min(AccountName) AS sp FROM usage_records GROUP BY 1, 2)) WHERE rn = 1
