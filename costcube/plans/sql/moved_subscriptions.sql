SELECT SubscriptionGuid, AccountId, min(Date) AS first_date, max(Date) AS last_date, count(*) AS records FROM usage_records WHERE SubscriptionGuid IN (SELECT SubscriptionGuid FROM usage_records GROUP BY 1 HAVING count(DISTINCT AccountId) >= 2) GROUP BY 1, 2
