WITH n AS (SELECT SubscriptionGuid, sp AS SubscriptionName FROM (SELECT SubscriptionGuid, sp, row_number() OVER (PARTITION BY SubscriptionGuid ORDER BY last DESC, f ASC) AS rn FROM (SELECT SubscriptionGuid, lower(rtrim(SubscriptionName)) AS f, max(Date) AS last, min(SubscriptionName) AS sp FROM usage_records GROUP BY 1, 2)) WHERE rn = 1), m AS (SELECT SubscriptionGuid, CAST(date_trunc('month', Date) AS DATE) AS mo, sum(Cost) AS cost, count(*) AS records FROM usage_records GROUP BY 1, 2) SELECT m.SubscriptionGuid, n.SubscriptionName, strftime(m.mo, '%Y') || ' M' || strftime(m.mo, '%m') AS YearMonth, m.cost, p.cost AS previous_cost, CAST(m.cost - p.cost AS DECIMAL(38,22)) AS change, m.records FROM m LEFT JOIN m p ON p.SubscriptionGuid = m.SubscriptionGuid AND CAST(p.mo + INTERVAL 1 MONTH AS DATE) = m.mo LEFT JOIN n ON n.SubscriptionGuid = m.SubscriptionGuid
