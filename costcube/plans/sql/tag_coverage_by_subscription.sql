WITH n AS (SELECT SubscriptionGuid, sp AS SubscriptionName FROM (SELECT SubscriptionGuid, sp, row_number() OVER (PARTITION BY SubscriptionGuid ORDER BY last DESC, f ASC) AS rn FROM (SELECT SubscriptionGuid, lower(rtrim(SubscriptionName)) AS f, max(Date) AS last, min(SubscriptionName) AS sp FROM usage_records GROUP BY 1, 2)) WHERE rn = 1), t AS (SELECT DISTINCT RecordId FROM (SELECT * FROM usage_tags WHERE NOT (lower(TagName) LIKE 'hidden-%' OR lower(TagName) LIKE 'link:%'))), c AS (SELECT r.SubscriptionGuid, sum(r.Cost) AS cost, sum(CASE WHEN t.RecordId IS NOT NULL THEN r.Cost ELSE 0 END) AS tagged_cost, sum(CASE WHEN t.RecordId IS NULL THEN r.Cost ELSE 0 END) AS untagged_cost FROM usage_records r LEFT JOIN t USING (RecordId) GROUP BY 1) SELECT c.SubscriptionGuid, n.SubscriptionName, c.cost, c.tagged_cost, c.untagged_cost FROM c LEFT JOIN n USING (SubscriptionGuid)
