SELECT min(Location) AS Location FROM usage_records GROUP BY lower(rtrim(Location))
