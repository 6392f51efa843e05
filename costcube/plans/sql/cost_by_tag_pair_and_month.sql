WITH g AS (SELECT DISTINCT RecordId, lower(rtrim(TagName)) AS n, lower(rtrim(TagValue)) AS v FROM (SELECT * FROM usage_tags WHERE NOT (lower(TagName) LIKE 'hidden-%' OR lower(TagName) LIKE 'link:%'))), lab AS (SELECT lower(rtrim(TagName)) AS n, lower(rtrim(TagValue)) AS v, min(TagName) AS TagName, min(TagValue) AS TagValue FROM (SELECT * FROM usage_tags WHERE NOT (lower(TagName) LIKE 'hidden-%' OR lower(TagName) LIKE 'link:%')) GROUP BY 1, 2), c AS (SELECT g.n, g.v, (strftime(r.Date, '%Y') || ' M' || strftime(r.Date, '%m')) AS YearMonth, sum(r.Cost) AS cost, count(*) AS records FROM g JOIN usage_records r USING (RecordId) GROUP BY 1, 2, 3), h AS (SELECT c.*, lab.TagName, lab.TagValue, md5(unhex(list_aggr(list_transform(string_split(c.n || ':' || c.v, ''), lambda c: printf('%02x%02x', unicode(c) % 256, unicode(c) // 256)), 'string_agg', ''))) AS h FROM c JOIN lab USING (n, v)) SELECT upper(substr(h,7,2)||substr(h,5,2)||substr(h,3,2)||substr(h,1,2)||'-'||substr(h,11,2)||substr(h,9,2)||'-'||substr(h,15,2)||substr(h,13,2)||'-'||substr(h,17,4)||'-'||substr(h,21,12)) AS TagNameValueId, YearMonth, TagName, TagValue, cost, records FROM h
