SELECT RecordId, upper(substr(hg,7,2)||substr(hg,5,2)||substr(hg,3,2)||substr(hg,1,2)||'-'||substr(hg,11,2)||substr(hg,9,2)||'-'||substr(hg,15,2)||substr(hg,13,2)||'-'||substr(hg,17,4)||'-'||substr(hg,21,12)) AS ResourceGroupId, upper(substr(hm,7,2)||substr(hm,5,2)||substr(hm,3,2)||substr(hm,1,2)||'-'||substr(hm,11,2)||substr(hm,9,2)||'-'||substr(hm,15,2)||substr(hm,13,2)||'-'||substr(hm,17,4)||'-'||substr(hm,21,12)) AS NewMeterId, Date, Location, InstanceId, Product, Cost, ConsumedQuantity, UnitOfMeasure FROM (SELECT *, md5(CAST(DepartmentId AS VARCHAR) || ':' || CAST(AccountId AS VARCHAR) || ':' || upper(SubscriptionGuid) || ':' || lower(rtrim(ResourceGroup))) AS hg, md5(lower(rtrim(MeterCategory)) || ':' || lower(rtrim(MeterSubCategory)) || ':' || lower(rtrim(MeterName))) AS hm FROM usage_records)
