WITH g AS (SELECT DISTINCT RecordId, lower(rtrim(TagName)) AS k FROM (SELECT * FROM usage_tags WHERE NOT (lower(TagName) LIKE 'hidden-%' OR lower(TagName) LIKE 'link:%'))), lab AS (SELECT lower(rtrim(TagName)) AS k, min(TagName) AS TagName FROM (SELECT * FROM usage_tags WHERE NOT (lower(TagName) LIKE 'hidden-%' OR lower(TagName) LIKE 'link:%')) GROUP BY 1), m AS (SELECT g.k, sum(Cost) AS cost, sum(ConsumedQuantity) AS quantity, count(*) AS records, count(DISTINCT lower(rtrim(InstanceId))) AS instances FROM g JOIN usage_records r USING (RecordId) GROUP BY g.k) SELECT lab.TagName, m.cost, m.quantity, m.records, m.instances FROM m JOIN lab USING (k)
