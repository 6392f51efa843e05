WITH n AS (SELECT SubscriptionGuid, sp AS SubscriptionName FROM (SELECT SubscriptionGuid, sp, row_number() OVER (PARTITION BY SubscriptionGuid ORDER BY last DESC, f ASC) AS rn FROM (SELECT SubscriptionGuid, lower(rtrim(SubscriptionName)) AS f, max(Date) AS last, min(SubscriptionName) AS sp FROM usage_records GROUP BY 1, 2)) WHERE rn = 1) SELECT c.SubscriptionGuid, n.SubscriptionName, c.instances, c.records FROM (SELECT SubscriptionGuid, count(DISTINCT lower(rtrim(InstanceId))) AS instances, count(*) AS records FROM usage_records GROUP BY 1) c LEFT JOIN n USING (SubscriptionGuid)
