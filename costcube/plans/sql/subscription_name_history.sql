WITH h AS (SELECT SubscriptionGuid, lower(rtrim(SubscriptionName)) AS f, min(SubscriptionName) AS SubscriptionName, min(Date) AS first_date, max(Date) AS last_date, count(*) AS records FROM usage_records GROUP BY 1, 2), w AS (SELECT SubscriptionGuid, f FROM (SELECT SubscriptionGuid, f, row_number() OVER (PARTITION BY SubscriptionGuid ORDER BY last_date DESC, f ASC) AS rn FROM h) WHERE rn = 1) SELECT h.SubscriptionGuid, h.SubscriptionName, h.first_date, h.last_date, h.records, (h.f = w.f) AS is_latest FROM h JOIN w USING (SubscriptionGuid)
