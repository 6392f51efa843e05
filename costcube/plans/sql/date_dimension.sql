SELECT Date, CAST(year(Date) AS INTEGER) AS Year, 'M' || strftime(Date, '%m') AS MonthName, 'Q' || CAST(quarter(Date) AS VARCHAR) AS QuarterName, 'W' || lpad(CAST(CAST(floor((dayofyear(Date) + dayofweek(date_trunc('year', Date)) - 1) / 7) + 1 AS INTEGER) AS VARCHAR), 2, '0') AS WeekName, strftime(Date, '%Y') || ' Q' || CAST(quarter(Date) AS VARCHAR) AS YearQuarter, (strftime(Date, '%Y') || ' M' || strftime(Date, '%m')) AS YearMonth, strftime(Date, '%Y') || ' W' || lpad(CAST(CAST(floor((dayofyear(Date) + dayofweek(date_trunc('year', Date)) - 1) / 7) + 1 AS INTEGER) AS VARCHAR), 2, '0') AS YearWeek, CAST(isodow(Date) AS INTEGER) AS Weekday FROM (SELECT DISTINCT Date FROM usage_records)
