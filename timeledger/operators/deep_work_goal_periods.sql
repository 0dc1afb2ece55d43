-- Unbroken periods in which each owner met or missed 300 deep-work hours within the last 365 days, day by day until 2024-12-31.
WITH deep AS (
  SELECT owner_id, date, sum(duration) AS hours
  FROM time_log WHERE category_id IN (SELECT id FROM categories WHERE name = 'Deep Work') AND isfinite(duration)
  GROUP BY owner_id, date
), days AS (
  SELECT owner_id, unnest(generate_series(min(date), DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
  FROM time_log GROUP BY owner_id
), recent AS (
  SELECT d.owner_id, d.day, coalesce(sum(f.hours), 0.0) AS hours
  FROM days d LEFT JOIN deep f ON f.owner_id = d.owner_id AND f.date BETWEEN d.day - 365 AND d.day
  GROUP BY d.owner_id, d.day
), judged AS (
  SELECT *, hours >= 300 - 1e-6 AS goal_met,
         row_number() OVER (PARTITION BY owner_id ORDER BY day)
         - row_number() OVER (PARTITION BY owner_id, hours >= 300 - 1e-6 ORDER BY day) AS run
  FROM recent
)
SELECT owner_id, min(day) AS first_day, max(day) AS last_day, goal_met, arg_max(hours, day) AS recent_hours
FROM judged GROUP BY owner_id, goal_met, run
