WITH k AS (SELECT md5(lower(rtrim(MeterCategory)) || ':' || lower(rtrim(MeterSubCategory)) || ':' || lower(rtrim(MeterName))) AS h, MeterCategory, MeterSubCategory, MeterName FROM usage_records) SELECT upper(substr(h,7,2)||substr(h,5,2)||substr(h,3,2)||substr(h,1,2)||'-'||substr(h,11,2)||substr(h,9,2)||'-'||substr(h,15,2)||substr(h,13,2)||'-'||substr(h,17,4)||'-'||substr(h,21,12)) AS NewMeterId, min(MeterCategory) AS MeterCategory, min(MeterSubCategory) AS MeterSubcategory, min(MeterName) AS MeterName FROM k GROUP BY h
