WITH dn AS (SELECT DepartmentId, sp AS DepartmentName FROM (SELECT DepartmentId, sp, row_number() OVER (PARTITION BY DepartmentId ORDER BY last DESC, f ASC) AS rn FROM (SELECT DepartmentId, lower(rtrim(DepartmentName)) AS f, max(Date) AS last, min(DepartmentName) AS sp FROM usage_records GROUP BY 1, 2)) WHERE rn = 1), an AS (SELECT AccountId, sp AS AccountName FROM (SELECT AccountId, sp, row_number() OVER (PARTITION BY AccountId ORDER BY last DESC, f ASC) AS rn FROM (SELECT AccountId, lower(rtrim(AccountName)) AS f, max(Date) AS last, min(AccountName) AS sp FROM usage_records GROUP BY 1, 2)) WHERE rn = 1), sn AS (SELECT SubscriptionGuid, sp AS SubscriptionName FROM (SELECT SubscriptionGuid, sp, row_number() OVER (PARTITION BY SubscriptionGuid ORDER BY last DESC, f ASC) AS rn FROM (SELECT SubscriptionGuid, lower(rtrim(SubscriptionName)) AS f, max(Date) AS last, min(SubscriptionName) AS sp FROM usage_records GROUP BY 1, 2)) WHERE rn = 1), g AS (SELECT DepartmentId, AccountId, SubscriptionGuid, lower(rtrim(ResourceGroup)) AS rgf, min(ResourceGroup) AS ResourceGroup FROM usage_records GROUP BY DepartmentId, AccountId, SubscriptionGuid, lower(rtrim(ResourceGroup))), org AS (SELECT g.*, dn.DepartmentName, an.AccountName, sn.SubscriptionName, sn.SubscriptionName || ' (' || g.SubscriptionGuid || ')' AS SubscriptionNameId, md5(CAST(g.DepartmentId AS VARCHAR) || ':' || CAST(g.AccountId AS VARCHAR) || ':' || upper(g.SubscriptionGuid) || ':' || g.rgf) AS h FROM g LEFT JOIN dn USING (DepartmentId) LEFT JOIN an USING (AccountId) LEFT JOIN sn USING (SubscriptionGuid)) SELECT upper(substr(h,7,2)||substr(h,5,2)||substr(h,3,2)||substr(h,1,2)||'-'||substr(h,11,2)||substr(h,9,2)||'-'||substr(h,15,2)||substr(h,13,2)||'-'||substr(h,17,4)||'-'||substr(h,21,12)) AS ResourceGroupId, DepartmentId, AccountId, DepartmentName, AccountName, SubscriptionName, SubscriptionGuid, ResourceGroup, SubscriptionNameId FROM org
