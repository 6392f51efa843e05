SELECT RecordId, upper(substr(h,7,2)||substr(h,5,2)||substr(h,3,2)||substr(h,1,2)||'-'||substr(h,11,2)||substr(h,9,2)||'-'||substr(h,15,2)||substr(h,13,2)||'-'||substr(h,17,4)||'-'||substr(h,21,12)) AS TagNameValueId, TagName, TagValue FROM (SELECT *, md5(unhex(list_aggr(list_transform(string_split(lower(rtrim(TagName)) || ':' || lower(rtrim(TagValue)), ''), lambda c: printf('%02x%02x', unicode(c) % 256, unicode(c) // 256)), 'string_agg', ''))) AS h FROM (SELECT * FROM usage_tags WHERE NOT (lower(TagName) LIKE 'hidden-%' OR lower(TagName) LIKE 'link:%')))
