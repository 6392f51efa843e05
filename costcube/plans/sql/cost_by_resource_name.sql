SELECT min(ResourceName) AS ResourceName, sum(Cost) AS cost, sum(ConsumedQuantity) AS quantity, count(*) AS records, count(DISTINCT lower(rtrim(InstanceId))) AS instances FROM (SELECT *, split_part(InstanceId, '/', -1) AS ResourceName FROM usage_records) GROUP BY lower(rtrim(ResourceName))
