SELECT * REPLACE (if(action = 'unchanged', 'update', action) AS action) FROM outcomes
