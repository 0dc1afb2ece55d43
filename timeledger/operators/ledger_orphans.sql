-- Facts with a missing task, category or session reference.
SELECT * FROM (
  SELECT f.owner_id, f.id,
         t.id IS NULL AS missing_task, c.id IS NULL AS missing_category, s.id IS NULL AS missing_session
  FROM time_log f
  LEFT JOIN tasks t ON f.task_id = t.id
  LEFT JOIN categories c ON f.category_id = c.id
  LEFT JOIN sessions s ON f.owner_id = s.owner_id AND f.session_id = s.id
) WHERE missing_task OR missing_category OR missing_session
