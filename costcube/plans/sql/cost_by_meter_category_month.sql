WITH lab AS (SELECT lower(rtrim(MeterCategory)) AS k, min(MeterCategory) AS MeterCategory FROM usage_records GROUP BY 1), c AS (SELECT lower(rtrim(MeterCategory)) AS k, (strftime(Date, '%Y') || ' M' || strftime(Date, '%m')) AS YearMonth, sum(Cost) AS cost, sum(ConsumedQuantity) AS quantity, count(*) AS records, count(DISTINCT lower(rtrim(InstanceId))) AS instances FROM usage_records GROUP BY 1, 2) SELECT lab.MeterCategory, c.YearMonth, c.cost, c.quantity, c.records, c.instances FROM c JOIN lab USING (k)
