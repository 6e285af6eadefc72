SELECT action, count(o.action) AS row_count
FROM (VALUES ('insert'), ('update'), ('unchanged'), ('delete'), ('keep')) AS a(action) LEFT JOIN outcomes AS o USING (action)
GROUP BY action
UNION ALL
SELECT 'affected', count(*) FROM outcomes WHERE action IN ('insert', 'update', 'delete')
