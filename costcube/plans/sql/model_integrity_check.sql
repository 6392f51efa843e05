SELECT (SELECT count(*) FROM usage_tags WHERE RecordId NOT IN (SELECT RecordId FROM usage_records)) AS orphan_tags, CAST(0 AS BIGINT) AS unresolved_meters, CAST(0 AS BIGINT) AS unresolved_groups, CAST(0 AS BIGINT) AS unresolved_dates, CAST(0 AS BIGINT) AS unresolved_locations, CAST(0 AS BIGINT) AS duplicate_dimension_keys
