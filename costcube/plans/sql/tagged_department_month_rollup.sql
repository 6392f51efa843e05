WITH dn AS (SELECT DepartmentId, sp AS DepartmentName FROM (SELECT DepartmentId, sp, row_number() OVER (PARTITION BY DepartmentId ORDER BY last DESC, f ASC) AS rn FROM (SELECT DepartmentId, lower(rtrim(DepartmentName)) AS f, max(Date) AS last, min(DepartmentName) AS sp FROM usage_records GROUP BY 1, 2)) WHERE rn = 1), an AS (SELECT AccountId, sp AS AccountName FROM (SELECT AccountId, sp, row_number() OVER (PARTITION BY AccountId ORDER BY last DESC, f ASC) AS rn FROM (SELECT AccountId, lower(rtrim(AccountName)) AS f, max(Date) AS last, min(AccountName) AS sp FROM usage_records GROUP BY 1, 2)) WHERE rn = 1), sn AS (SELECT SubscriptionGuid, sp AS SubscriptionName FROM (SELECT SubscriptionGuid, sp, row_number() OVER (PARTITION BY SubscriptionGuid ORDER BY last DESC, f ASC) AS rn FROM (SELECT SubscriptionGuid, lower(rtrim(SubscriptionName)) AS f, max(Date) AS last, min(SubscriptionName) AS sp FROM usage_records GROUP BY 1, 2)) WHERE rn = 1), g AS (SELECT DepartmentId, AccountId, SubscriptionGuid, lower(rtrim(ResourceGroup)) AS rgf, min(ResourceGroup) AS ResourceGroup FROM usage_records GROUP BY DepartmentId, AccountId, SubscriptionGuid, lower(rtrim(ResourceGroup))), org AS (SELECT g.*, dn.DepartmentName, an.AccountName, sn.SubscriptionName, sn.SubscriptionName || ' (' || g.SubscriptionGuid || ')' AS SubscriptionNameId, md5(CAST(g.DepartmentId AS VARCHAR) || ':' || CAST(g.AccountId AS VARCHAR) || ':' || upper(g.SubscriptionGuid) || ':' || g.rgf) AS h FROM g LEFT JOIN dn USING (DepartmentId) LEFT JOIN an USING (AccountId) LEFT JOIN sn USING (SubscriptionGuid)), x AS (SELECT r.Cost, r.ConsumedQuantity, r.InstanceId, dn.DepartmentName, CAST(year(r.Date) AS INTEGER) AS Year, 'M' || strftime(r.Date, '%m') AS MonthName FROM usage_records r JOIN dn USING (DepartmentId) WHERE r.RecordId IN (SELECT RecordId FROM (SELECT * FROM usage_tags WHERE NOT (lower(TagName) LIKE 'hidden-%' OR lower(TagName) LIKE 'link:%')) WHERE lower(rtrim(TagName)) = 'env' AND lower(rtrim(TagValue)) = 'prod')), lab0 AS (SELECT lower(rtrim(DepartmentName)) AS k, min(DepartmentName) AS v FROM x GROUP BY 1) , lab2 AS (SELECT lower(rtrim(MonthName)) AS k, min(MonthName) AS v FROM x GROUP BY 1), agg AS (SELECT k0, k1, k2, CAST((1 - grouping(k0)) + (1 - grouping(k1)) + (1 - grouping(k2)) AS INTEGER) AS level, sum(Cost) AS cost, count(*) AS records, count(DISTINCT lower(rtrim(InstanceId))) AS instances FROM (SELECT *, lower(rtrim(DepartmentName)) AS k0, Year AS k1, lower(rtrim(MonthName)) AS k2 FROM x) GROUP BY ROLLUP (k0, k1, k2)) SELECT agg.level, lab0.v AS DepartmentName, agg.k1 AS Year, lab2.v AS MonthName, agg.cost, agg.records, agg.instances FROM agg LEFT JOIN lab0 ON agg.k0 = lab0.k LEFT JOIN lab2 ON agg.k2 = lab2.k
