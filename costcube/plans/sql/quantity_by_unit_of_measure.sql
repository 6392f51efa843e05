SELECT min(UnitOfMeasure) AS UnitOfMeasure, sum(ConsumedQuantity) AS quantity, count(*) AS records, sum(Cost) AS cost FROM usage_records GROUP BY lower(rtrim(UnitOfMeasure))
