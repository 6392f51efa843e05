WITH x AS (SELECT Cost, ConsumedQuantity, InstanceId, MeterCategory, MeterSubCategory AS MeterSubcategory, MeterName FROM usage_records), lab0 AS (SELECT lower(rtrim(MeterCategory)) AS k, min(MeterCategory) AS v FROM x GROUP BY 1) , lab1 AS (SELECT lower(rtrim(MeterSubcategory)) AS k, min(MeterSubcategory) AS v FROM x GROUP BY 1) , lab2 AS (SELECT lower(rtrim(MeterName)) AS k, min(MeterName) AS v FROM x GROUP BY 1), agg AS (SELECT k0, k1, k2, CAST((1 - grouping(k0)) + (1 - grouping(k1)) + (1 - grouping(k2)) AS INTEGER) AS level, sum(Cost) AS cost, sum(ConsumedQuantity) AS quantity, count(*) AS records, count(DISTINCT lower(rtrim(InstanceId))) AS instances FROM (SELECT *, lower(rtrim(MeterCategory)) AS k0, lower(rtrim(MeterSubcategory)) AS k1, lower(rtrim(MeterName)) AS k2 FROM x) GROUP BY ROLLUP (k0, k1, k2)) SELECT agg.level, lab0.v AS MeterCategory, lab1.v AS MeterSubcategory, lab2.v AS MeterName, agg.cost, agg.quantity, agg.records, agg.instances FROM agg LEFT JOIN lab0 ON agg.k0 = lab0.k LEFT JOIN lab1 ON agg.k1 = lab1.k LEFT JOIN lab2 ON agg.k2 = lab2.k
