-- Work modes with shares below 0.005 folded into Other, then minor rows dropped.
WITH hours AS (
  SELECT f.owner_id, CAST(date_trunc('week', f.date) AS DATE) AS week_start,
         c.name AS category, sum(f.duration) AS hours
  FROM time_log f JOIN categories c ON f.category_id = c.id
  GROUP BY f.owner_id, week_start, c.name
), weeks AS (
  SELECT *, sum(hours) OVER (PARTITION BY owner_id, week_start) AS total FROM hours
), modes AS (
  SELECT owner_id, week_start, category, hours, hours / total AS share
  FROM weeks WHERE total <> 0
)
SELECT owner_id, week_start, category, hours, share FROM (
  SELECT owner_id, week_start,
         CASE WHEN share < 0.005 THEN 'Other' ELSE category END AS category,
         sum(hours) AS hours, sum(share) AS share
  FROM modes WHERE share IS NOT NULL GROUP BY ALL
) WHERE share >= 0.005
