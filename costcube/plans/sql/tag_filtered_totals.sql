SELECT sum(Cost) AS cost, sum(ConsumedQuantity) AS quantity, count(*) AS records, count(DISTINCT lower(rtrim(InstanceId))) AS instances FROM usage_records WHERE RecordId IN (SELECT RecordId FROM (SELECT * FROM usage_tags WHERE NOT (lower(TagName) LIKE 'hidden-%' OR lower(TagName) LIKE 'link:%')) WHERE (lower(rtrim(TagName)) = 'env' AND lower(rtrim(TagValue)) = 'prod') OR (lower(rtrim(TagName)) = 'team' AND lower(rtrim(TagValue)) = 'ops'))
