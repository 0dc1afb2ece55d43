-- Facts with task and category names; facts with a missing name are dropped.
SELECT f.owner_id, f.id, f.date, f.duration, t.name AS task, c.name AS category, f.comment
FROM time_log f JOIN tasks t ON f.task_id = t.id JOIN categories c ON f.category_id = c.id
