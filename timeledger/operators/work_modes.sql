-- Hours and share of the week per category name.
WITH hours AS (
  SELECT f.owner_id, CAST(date_trunc('week', f.date) AS DATE) AS week_start,
         c.name AS category, sum(f.duration) AS hours
  FROM time_log f JOIN categories c ON f.category_id = c.id
  GROUP BY f.owner_id, week_start, c.name
), weeks AS (
  SELECT *, sum(hours) OVER (PARTITION BY owner_id, week_start) AS total FROM hours
)
SELECT owner_id, week_start, category, hours,
       CASE WHEN total <> 0 THEN hours / total END AS share
FROM weeks
