SELECT upper(MeterId) AS MeterId, count(DISTINCT lower(rtrim(MeterCategory)) || ':' || lower(rtrim(MeterSubCategory)) || ':' || lower(rtrim(MeterName))) AS meters FROM usage_records GROUP BY 1 HAVING meters >= 2
