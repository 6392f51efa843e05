SELECT YearMonth, CAST(rn AS INTEGER) AS rank, InstanceId, cost FROM (SELECT *, row_number() OVER (PARTITION BY YearMonth ORDER BY cost DESC, r ASC) AS rn FROM (SELECT (strftime(Date, '%Y') || ' M' || strftime(Date, '%m')) AS YearMonth, lower(rtrim(InstanceId)) AS r, min(InstanceId) AS InstanceId, sum(Cost) AS cost FROM usage_records GROUP BY 1, 2)) WHERE rn <= 20
