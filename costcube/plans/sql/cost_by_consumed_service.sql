SELECT min(ConsumedService) AS ConsumedService, sum(Cost) AS cost, sum(ConsumedQuantity) AS quantity, count(*) AS records, count(DISTINCT lower(rtrim(InstanceId))) AS instances FROM usage_records GROUP BY lower(rtrim(ConsumedService))
