WITH dn AS (SELECT DepartmentId, sp AS DepartmentName FROM (SELECT DepartmentId, sp, row_number() OVER (PARTITION BY DepartmentId ORDER BY last DESC, f ASC) AS rn FROM (SELECT DepartmentId, lower(rtrim(DepartmentName)) AS f, max(Date) AS last, min(DepartmentName) AS sp FROM usage_records GROUP BY 1, 2)) WHERE rn = 1), an AS (SELECT AccountId, sp AS AccountName FROM (SELECT AccountId, sp, row_number() OVER (PARTITION BY AccountId ORDER BY last DESC, f ASC) AS rn FROM (SELECT AccountId, lower(rtrim(AccountName)) AS f, max(Date) AS last, min(AccountName) AS sp FROM usage_records GROUP BY 1, 2)) WHERE rn = 1), sn AS (SELECT SubscriptionGuid, sp AS SubscriptionName FROM (SELECT SubscriptionGuid, sp, row_number() OVER (PARTITION BY SubscriptionGuid ORDER BY last DESC, f ASC) AS rn FROM (SELECT SubscriptionGuid, lower(rtrim(SubscriptionName)) AS f, max(Date) AS last, min(SubscriptionName) AS sp FROM usage_records GROUP BY 1, 2)) WHERE rn = 1), g AS (SELECT DepartmentId, AccountId, SubscriptionGuid, lower(rtrim(ResourceGroup)) AS rgf, min(ResourceGroup) AS ResourceGroup FROM usage_records GROUP BY DepartmentId, AccountId, SubscriptionGuid, lower(rtrim(ResourceGroup))), org AS (SELECT g.*, dn.DepartmentName, an.AccountName, sn.SubscriptionName, sn.SubscriptionName || ' (' || g.SubscriptionGuid || ')' AS SubscriptionNameId, md5(CAST(g.DepartmentId AS VARCHAR) || ':' || CAST(g.AccountId AS VARCHAR) || ':' || upper(g.SubscriptionGuid) || ':' || g.rgf) AS h FROM g LEFT JOIN dn USING (DepartmentId) LEFT JOIN an USING (AccountId) LEFT JOIN sn USING (SubscriptionGuid)), x AS (SELECT r.Cost, r.ConsumedQuantity, r.InstanceId, r.Date, org.DepartmentName, org.AccountName, org.SubscriptionName, org.ResourceGroup, org.SubscriptionNameId FROM usage_records r JOIN org ON r.DepartmentId = org.DepartmentId AND r.AccountId = org.AccountId AND r.SubscriptionGuid = org.SubscriptionGuid AND lower(rtrim(r.ResourceGroup)) = org.rgf), lab1 AS (SELECT lower(rtrim(DepartmentName)) AS k, min(DepartmentName) AS v FROM x GROUP BY 1), lab2 AS (SELECT lower(rtrim(AccountName)) AS k, min(AccountName) AS v FROM x GROUP BY 1), c AS (SELECT lower(rtrim(DepartmentName)) AS k1, lower(rtrim(AccountName)) AS k2, (strftime(Date, '%Y') || ' M' || strftime(Date, '%m')) AS YearMonth, sum(Cost) AS cost, sum(ConsumedQuantity) AS quantity, count(*) AS records, count(DISTINCT lower(rtrim(InstanceId))) AS instances FROM x GROUP BY 1, 2, 3) SELECT lab1.v AS DepartmentName, lab2.v AS AccountName, c.YearMonth, c.cost, c.quantity, c.records, c.instances FROM c LEFT JOIN lab1 ON c.k1 = lab1.k LEFT JOIN lab2 ON c.k2 = lab2.k
