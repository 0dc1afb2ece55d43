-- Both versions of every conflicting fact, with the columns that differ.
WITH conflicts AS (
  SELECT 'time_log' AS table_name, coalesce(m.owner_id, r.owner_id) AS owner_id, coalesce(m.id, r.id) AS id,
         CASE WHEN m.id IS NULL THEN 'replica_only' WHEN r.id IS NULL THEN 'master_only' ELSE 'changed' END AS kind
  FROM (SELECT t.* FROM time_log t JOIN (SELECT owner_id, max(id) AS mx FROM replica_time_log GROUP BY owner_id) b ON t.owner_id = b.owner_id WHERE t.id <= b.mx) m FULL OUTER JOIN replica_time_log r ON m.owner_id = r.owner_id AND m.id = r.id
  WHERE m.id IS NULL OR r.id IS NULL OR NOT (m.date IS NOT DISTINCT FROM r.date AND m.duration IS NOT DISTINCT FROM r.duration AND m.category_id IS NOT DISTINCT FROM r.category_id AND m.task_id IS NOT DISTINCT FROM r.task_id AND m.session_id IS NOT DISTINCT FROM r.session_id AND m.comment IS NOT DISTINCT FROM r.comment AND m.start_ts IS NOT DISTINCT FROM r.start_ts AND m.end_ts IS NOT DISTINCT FROM r.end_ts)
  UNION ALL
  SELECT 'sessions' AS table_name, coalesce(m.owner_id, r.owner_id) AS owner_id, coalesce(m.id, r.id) AS id,
         CASE WHEN m.id IS NULL THEN 'replica_only' WHEN r.id IS NULL THEN 'master_only' ELSE 'changed' END AS kind
  FROM (SELECT t.* FROM sessions t JOIN (SELECT owner_id, max(id) AS mx FROM replica_sessions GROUP BY owner_id) b ON t.owner_id = b.owner_id WHERE t.id <= b.mx) m FULL OUTER JOIN replica_sessions r ON m.owner_id = r.owner_id AND m.id = r.id
  WHERE m.id IS NULL OR r.id IS NULL OR NOT (m.app_version IS NOT DISTINCT FROM r.app_version AND m."user" IS NOT DISTINCT FROM r."user" AND m.platform IS NOT DISTINCT FROM r.platform AND m.ts IS NOT DISTINCT FROM r.ts AND m.input_type IS NOT DISTINCT FROM r.input_type)
  UNION ALL
  SELECT 'tasks' AS table_name, CAST(NULL AS BIGINT) AS owner_id, coalesce(m.id, r.id) AS id,
         CASE WHEN m.id IS NULL THEN 'replica_only' WHEN r.id IS NULL THEN 'master_only' ELSE 'changed' END AS kind
  FROM (SELECT * FROM tasks WHERE id <= (SELECT max(id) FROM replica_tasks)) m FULL OUTER JOIN replica_tasks r ON m.id = r.id
  WHERE m.id IS NULL OR r.id IS NULL OR NOT (m.user_key IS NOT DISTINCT FROM r.user_key AND m.name IS NOT DISTINCT FROM r.name)
  UNION ALL
  SELECT 'categories' AS table_name, CAST(NULL AS BIGINT) AS owner_id, coalesce(m.id, r.id) AS id,
         CASE WHEN m.id IS NULL THEN 'replica_only' WHEN r.id IS NULL THEN 'master_only' ELSE 'changed' END AS kind
  FROM (SELECT * FROM categories WHERE id <= (SELECT max(id) FROM categories)) m FULL OUTER JOIN categories r ON m.id = r.id
  WHERE m.id IS NULL OR r.id IS NULL OR NOT (m.user_key IS NOT DISTINCT FROM r.user_key AND m.name IS NOT DISTINCT FROM r.name)
), copied AS (
  SELECT r.*, r.id AS old_id,
         coalesce(m.mx, 0) + row_number() OVER (PARTITION BY r.owner_id ORDER BY r.id) AS new_id
  FROM replica_time_log r
  JOIN (SELECT owner_id, id FROM conflicts WHERE table_name = 'time_log' AND kind IN ('changed', 'replica_only')) c
    ON r.owner_id = c.owner_id AND r.id = c.id
  LEFT JOIN (SELECT owner_id, max(id) AS mx FROM time_log GROUP BY owner_id) m ON r.owner_id = m.owner_id
), copy_sessions AS (
  SELECT s.owner_id, s.id AS old_id,
         coalesce(m.mx, 0) + row_number() OVER (PARTITION BY s.owner_id ORDER BY s.id) AS new_id
  FROM replica_sessions s
  JOIN (SELECT owner_id, id FROM conflicts WHERE table_name = 'sessions' AND kind IN ('changed', 'replica_only')) c
    ON s.owner_id = c.owner_id AND s.id = c.id
  LEFT JOIN (SELECT owner_id, max(id) AS mx FROM sessions GROUP BY owner_id) m ON s.owner_id = m.owner_id
  WHERE (s.owner_id, s.id) IN (SELECT (owner_id, session_id) FROM copied)
), copy_tasks AS (
  SELECT t.id AS old_id, CASE WHEN t.user_key IN (SELECT user_key FROM tasks WHERE user_key IS NOT NULL) THEN NULL ELSE t.user_key END AS user_key,
         t.name, (SELECT max(id) FROM tasks) + row_number() OVER (ORDER BY t.id) AS new_id
  FROM replica_tasks t
  WHERE t.id IN (SELECT id FROM conflicts WHERE table_name = 'tasks' AND kind IN ('changed', 'replica_only'))
    AND t.id IN (SELECT task_id FROM copied)
), merged AS (
  SELECT owner_id, id, date, duration, category_id, task_id, session_id, comment, start_ts, end_ts FROM time_log
  UNION ALL
  SELECT c.owner_id, c.new_id, c.date, c.duration, c.category_id, coalesce(t.new_id, c.task_id),
         coalesce(s.new_id, c.session_id), c.comment, c.start_ts, c.end_ts
  FROM copied c
  LEFT JOIN copy_sessions s ON c.owner_id = s.owner_id AND c.session_id = s.old_id
  LEFT JOIN copy_tasks t ON c.task_id = t.old_id
), merged_tasks AS (
  SELECT id, user_key, name FROM tasks UNION ALL SELECT new_id, user_key, name FROM copy_tasks
)
SELECT c.owner_id, c.id, c.kind,
       CASE WHEN c.kind = 'changed' THEN array_to_string(list_filter([CASE WHEN m.date IS DISTINCT FROM r.date THEN 'date' END, CASE WHEN m.duration IS DISTINCT FROM r.duration THEN 'duration' END, CASE WHEN m.category_id IS DISTINCT FROM r.category_id THEN 'category_id' END, CASE WHEN m.task_id IS DISTINCT FROM r.task_id THEN 'task_id' END, CASE WHEN m.session_id IS DISTINCT FROM r.session_id THEN 'session_id' END, CASE WHEN m.comment IS DISTINCT FROM r.comment THEN 'comment' END, CASE WHEN m.start_ts IS DISTINCT FROM r.start_ts THEN 'start_ts' END, CASE WHEN m.end_ts IS DISTINCT FROM r.end_ts THEN 'end_ts' END], lambda x: x IS NOT NULL), ',') END AS changed_columns,
       m.date AS master_date, m.duration AS master_duration, m.category_id AS master_category_id, m.task_id AS master_task_id, m.session_id AS master_session_id, m.comment AS master_comment, m.start_ts AS master_start_ts, m.end_ts AS master_end_ts,
       r.date AS replica_date, r.duration AS replica_duration, r.category_id AS replica_category_id, r.task_id AS replica_task_id, r.session_id AS replica_session_id, r.comment AS replica_comment, r.start_ts AS replica_start_ts, r.end_ts AS replica_end_ts
FROM conflicts c
LEFT JOIN time_log m ON c.owner_id = m.owner_id AND c.id = m.id
LEFT JOIN replica_time_log r ON c.owner_id = r.owner_id AND c.id = r.id
WHERE c.table_name = 'time_log'
