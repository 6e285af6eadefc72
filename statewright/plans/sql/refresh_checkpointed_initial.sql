-- The first bookmark lies before every event, so every widget is refreshed.
SELECT * FROM outcomes
