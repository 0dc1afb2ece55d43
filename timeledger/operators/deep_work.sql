-- Deep-work hours per owner, all time and since 2024-01-01, against a 300 h goal.
WITH facts AS (
  SELECT f.owner_id, f.date, f.duration, c.id IS NOT NULL AS deep
  FROM time_log f LEFT JOIN (SELECT id FROM categories WHERE name = 'Deep Work') c
    ON f.category_id = c.id
), totals AS (
  SELECT owner_id,
         coalesce(sum(CASE WHEN deep THEN duration END), 0.0) AS total_hours,
         coalesce(sum(CASE WHEN deep AND date >= DATE '2024-01-01' THEN duration END), 0.0) AS recent_hours
  FROM facts GROUP BY owner_id
)
SELECT owner_id, total_hours, recent_hours, 300.0 AS goal_hours, recent_hours >= 300.0 AS goal_met
FROM totals
