SELECT * FROM outcomes WHERE widget_id = 1000777
UNION ALL
SELECT *, 'keep' FROM widget_state WHERE NOT (widget_id = 1000777)
