SELECT (strftime(Date, '%Y') || ' M' || strftime(Date, '%m')) AS YearMonth, count(DISTINCT lower(rtrim(InstanceId))) AS instances, count(*) AS records FROM usage_records GROUP BY 1
