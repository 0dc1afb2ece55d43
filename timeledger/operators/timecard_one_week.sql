-- Weekly timecard for the week of 2024-06-12 only.
WITH facts AS (
  SELECT f.owner_id, CAST(date_trunc('week', f.date) AS DATE) AS week_start, f.task_id,
         t.name AS task, coalesce(t.user_key = 'i', false) AS incidental, f.duration
  FROM time_log f JOIN tasks t ON f.task_id = t.id
  WHERE f.date BETWEEN DATE '2024-06-10' AND DATE '2024-06-16'
), hours AS (
  SELECT owner_id, week_start, task_id, task, incidental, sum(duration) AS hours
  FROM facts GROUP BY owner_id, week_start, task_id, task, incidental
), weeks AS (
  SELECT *, sum(hours) OVER w AS week_hours,
         coalesce(sum(CASE WHEN incidental THEN hours END) OVER w, 0.0) AS overhead
  FROM hours WINDOW w AS (PARTITION BY owner_id, week_start)
)
SELECT owner_id, week_start, task_id, task, hours,
       CASE WHEN incidental THEN 0.0 WHEN week_hours = overhead THEN NULL
            ELSE hours + overhead * (hours / (week_hours - overhead)) END AS adjusted_hours,
       CASE WHEN incidental THEN 0.0 WHEN week_hours = overhead THEN NULL
            ELSE hours / (week_hours - overhead) END AS share,
       week_hours
FROM weeks WHERE week_hours > 0
