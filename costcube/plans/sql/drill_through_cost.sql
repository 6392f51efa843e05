SELECT RecordId, Date, Product, Cost AS ExtendedCost, ConsumedQuantity, UnitOfMeasure, InstanceId FROM usage_records WHERE lower(rtrim(MeterCategory)) = 'storage' AND (strftime(Date, '%Y') || ' M' || strftime(Date, '%m')) = '2026 M02'
