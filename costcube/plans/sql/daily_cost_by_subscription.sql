SELECT SubscriptionGuid, Date, sum(Cost) AS cost, count(*) AS records FROM usage_records GROUP BY 1, 2
