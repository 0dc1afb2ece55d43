-- Hours per owner, week and task with the week total.
WITH hours AS (
  SELECT f.owner_id, CAST(date_trunc('week', f.date) AS DATE) AS week_start, f.task_id,
         t.name AS task, sum(f.duration) AS hours
  FROM time_log f JOIN tasks t ON f.task_id = t.id
  GROUP BY f.owner_id, week_start, f.task_id, t.name
)
SELECT owner_id, week_start, task_id, task, hours,
       sum(hours) OVER (PARTITION BY owner_id, week_start) AS week_hours
FROM hours
