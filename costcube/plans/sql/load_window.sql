WITH m AS (SELECT max(Date) AS m FROM usage_records), p AS (SELECT * FROM (VALUES (DATE '2026-03-30'), (DATE '2026-04-13'), (DATE '2026-05-02')) t(today)), q AS (SELECT today, false AS store_empty, 0 AS months_back FROM p UNION ALL SELECT today, true, 0 FROM p UNION ALL SELECT today, true, 9 FROM p) SELECT q.today, q.store_empty, CAST(q.months_back AS INTEGER) AS months_back, CAST(CASE WHEN q.store_empty THEN least(q.today - 4, date_trunc('month', q.today) - to_months(q.months_back)) ELSE least(q.today - 4, m.m - 2) END AS DATE) AS date_from, CAST(q.today - 1 AS DATE) AS date_to FROM q, m
