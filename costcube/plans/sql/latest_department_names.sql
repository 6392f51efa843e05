SELECT DepartmentId, sp AS DepartmentName FROM (SELECT DepartmentId, sp, row_number() OVER (PARTITION BY DepartmentId ORDER BY last DESC, f ASC) AS rn FROM (SELECT DepartmentId, lower(rtrim(DepartmentName)) AS f, max(Date) AS last, min(DepartmentName) AS sp FROM usage_records GROUP BY 1, 2)) WHERE rn = 1
