-- New task and category rows for unseen imported names.
WITH files AS (
  SELECT file_id, owner_id, uploaded_at, regexp_replace(content, '^\x{FEFF}', '') AS content FROM timesheet_files
), found AS (
  SELECT file_id, owner_id, uploaded_at,
         regexp_extract_all(content, '((?:"(?:[^"]|"")*"|[^,\r\n]*)(?:,(?:"(?:[^"]|"")*"|[^,\r\n]*))*)(?:\r\n|\n|$)', 1) AS recs
  FROM files
), records AS (
  SELECT file_id, owner_id, uploaded_at, CAST(pos AS BIGINT) AS record_no, recs[pos] AS record
  FROM found, range(1, len(recs)) AS r(pos)
), fielded AS (
  SELECT *, list_transform(regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                     THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
  FROM records
), typed AS (
  SELECT file_id, owner_id, uploaded_at, record_no, fields,
         CASE WHEN regexp_full_match(coalesce(fields[1], ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(fields[1], '%m/%d/%Y') AS DATE)
              WHEN regexp_full_match(coalesce(fields[1], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(fields[1], '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(coalesce(fields[2], ''), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(trim(fields[2], ' ') AS DOUBLE) END AS dur
  FROM fielded
), parsed AS (
  SELECT file_id, owner_id, uploaded_at, record_no, date,
         CASE WHEN isfinite(dur) THEN dur END AS duration,
         fields[3] AS task, fields[4] AS category, coalesce(fields[5], '') AS comment, len(fields) AS n
  FROM typed
), csv_records AS (
  SELECT *, CASE WHEN date IS NULL THEN 'bad_date' WHEN duration IS NULL THEN 'bad_duration'
                 WHEN n < 4 THEN 'missing_field' END AS reject_reason
  FROM parsed
), accepted AS (
  SELECT * FROM csv_records WHERE reject_reason IS NULL
), task_firsts AS (
  SELECT task AS name, min((uploaded_at, file_id, record_no)) AS first_seen FROM accepted GROUP BY task
), cat_firsts AS (
  SELECT category AS name, min((uploaded_at, file_id, record_no)) AS first_seen FROM accepted GROUP BY category
), new_tasks AS (
  SELECT (SELECT coalesce(max(id), -1) FROM tasks) + row_number() OVER (ORDER BY first_seen, name) AS id,
         CAST(NULL AS VARCHAR) AS user_key, name
  FROM task_firsts WHERE name NOT IN (SELECT name FROM tasks)
), new_categories AS (
  SELECT (SELECT coalesce(max(id), -1) FROM categories) + row_number() OVER (ORDER BY first_seen, name) AS id,
         CAST(NULL AS VARCHAR) AS user_key, name
  FROM cat_firsts WHERE name NOT IN (SELECT name FROM categories)
), all_tasks AS (
  SELECT id, user_key, name FROM tasks UNION ALL SELECT * FROM new_tasks
), all_categories AS (
  SELECT id, user_key, name FROM categories UNION ALL SELECT * FROM new_categories
)
SELECT 'task' AS dim, id, name FROM new_tasks UNION ALL SELECT 'category', id, name FROM new_categories
