WITH x AS (SELECT Cost, ConsumedQuantity, InstanceId, Date, CAST(year(Date) AS INTEGER) AS Year, 'M' || strftime(Date, '%m') AS MonthName, 'Q' || CAST(quarter(Date) AS VARCHAR) AS QuarterName, 'W' || lpad(CAST(CAST(floor((dayofyear(Date) + dayofweek(date_trunc('year', Date)) - 1) / 7) + 1 AS INTEGER) AS VARCHAR), 2, '0') AS WeekName, strftime(Date, '%Y') || ' Q' || CAST(quarter(Date) AS VARCHAR) AS YearQuarter, (strftime(Date, '%Y') || ' M' || strftime(Date, '%m')) AS YearMonth, strftime(Date, '%Y') || ' W' || lpad(CAST(CAST(floor((dayofyear(Date) + dayofweek(date_trunc('year', Date)) - 1) / 7) + 1 AS INTEGER) AS VARCHAR), 2, '0') AS YearWeek, CAST(isodow(Date) AS INTEGER) AS Weekday FROM usage_records), lab1 AS (SELECT lower(rtrim(MonthName)) AS k, min(MonthName) AS v FROM x GROUP BY 1), agg AS (SELECT k0, k1, k2, CAST((1 - grouping(k0)) + (1 - grouping(k1)) + (1 - grouping(k2)) AS INTEGER) AS level, sum(Cost) AS cost, sum(ConsumedQuantity) AS quantity, count(*) AS records, count(DISTINCT lower(rtrim(InstanceId))) AS instances FROM (SELECT *, Year AS k0, lower(rtrim(MonthName)) AS k1, Date AS k2 FROM x) GROUP BY ROLLUP (k0, k1, k2)) SELECT agg.level, agg.k0 AS Year, lab1.v AS MonthName, agg.k2 AS Date, agg.cost, agg.quantity, agg.records, agg.instances FROM agg LEFT JOIN lab1 ON agg.k1 = lab1.k
