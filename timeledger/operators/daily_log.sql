-- Each owner's entries per day in id order with names and the day total.
WITH rows AS (
  SELECT f.owner_id, f.date, f.id, f.duration, t.name AS task, c.name AS category, f.comment
  FROM time_log f JOIN tasks t ON f.task_id = t.id JOIN categories c ON f.category_id = c.id
), days AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY owner_id, date ORDER BY id) AS INTEGER) AS position,
         sum(duration) OVER (PARTITION BY owner_id, date) AS day_hours
  FROM rows
)
SELECT owner_id, date, position, id, duration, task, category, comment, day_hours
FROM days WHERE day_hours <> 0
