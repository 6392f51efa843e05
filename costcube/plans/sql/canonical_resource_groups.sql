WITH g AS (SELECT DepartmentId, AccountId, SubscriptionGuid, min(ResourceGroup) AS ResourceGroup FROM usage_records GROUP BY DepartmentId, AccountId, SubscriptionGuid, lower(rtrim(ResourceGroup))), h AS (SELECT *, md5(CAST(DepartmentId AS VARCHAR) || ':' || CAST(AccountId AS VARCHAR) || ':' || upper(SubscriptionGuid) || ':' || lower(rtrim(ResourceGroup))) AS h FROM g) SELECT upper(substr(h,7,2)||substr(h,5,2)||substr(h,3,2)||substr(h,1,2)||'-'||substr(h,11,2)||substr(h,9,2)||'-'||substr(h,15,2)||substr(h,13,2)||'-'||substr(h,17,4)||'-'||substr(h,21,12)) AS ResourceGroupId, DepartmentId, AccountId, SubscriptionGuid, ResourceGroup FROM h
