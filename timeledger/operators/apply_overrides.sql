-- Calendar entries after typed replies.
WITH days AS (
  SELECT DISTINCT ON (event_id) *, CAST(start_ts AS DATE) AS date FROM appointments
), cal_days AS (
  SELECT owner_id, event_id, date, start_ts, end_ts, duration_min, subject, categories, busy_status, all_day
  FROM days WHERE end_ts <= CAST(date + 1 AS TIMESTAMP)
), kept AS (
  SELECT * FROM cal_days
  WHERE NOT all_day AND NOT coalesce(subject IN ('Lunch', 'Commute'), false) AND busy_status NOT IN (0, 3)
), labels AS (
  SELECT name, CAST(arg_min(user_key, id) AS INTEGER) AS k FROM categories WHERE user_key IS NOT NULL GROUP BY name
), entries AS (
  SELECT e.owner_id, e.event_id, e.date, e.start_ts, e.end_ts, e.duration_min / 60.0 AS duration,
         coalesce(l.k, 2) AS category, coalesce(e.subject, '') AS comment
  FROM kept e LEFT JOIN labels l ON trim(split_part(coalesce(e.categories, ''), ',', 1), ' ') = l.name
), replied AS (
  SELECT e.*, o.line AS reply
  FROM entries e LEFT JOIN (SELECT DISTINCT ON (event_id) event_id, line FROM overrides) o ON e.event_id = o.event_id
), ov_cat_keys AS (
  SELECT DISTINCT try_cast(user_key AS BIGINT) AS k FROM categories WHERE regexp_full_match(user_key, '[+-]?[0-9]+')
), ov_task_keys AS (
  SELECT DISTINCT user_key AS k FROM tasks WHERE user_key IS NOT NULL
), ov_tok AS (
  SELECT *, string_split(coalesce(reply, ''), ' ') AS _t FROM replied
), ov_tok2 AS (
  SELECT *, len(_t) AS _n, _t[2] AS _t1, _t[3] AS _t2,
    CASE WHEN regexp_full_match(_t[2], '[+-]?[0-9]+') THEN try_cast(_t[2] AS BIGINT) END AS _t1_int,
    CASE WHEN regexp_full_match(_t[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           OR regexp_full_match(lower(_t[1]), '[+-]?(nan|inf|infinity)') THEN try_cast(_t[1] AS DOUBLE) END AS _dur
  FROM ov_tok
), ov_flags AS (
  SELECT *, coalesce(_t1_int IN (SELECT k FROM ov_cat_keys), false) AS _cat1,
         coalesce(lower(_t1) IN (SELECT k FROM ov_task_keys), false) AS _task1,
         coalesce(lower(_t2) IN (SELECT k FROM ov_task_keys), false) AS _task2
  FROM ov_tok2
), ov_ruled AS (
  SELECT *, _n > 1 AND _cat1 AND _task2 AS _r2, _n > 1 AND _cat1 AND NOT _task2 AS _r3, _n > 1 AND NOT _cat1 AND _task1 AS _r4,
         CASE WHEN _n <= 1 THEN _n WHEN _cat1 AND _task2 THEN 3 WHEN _cat1 OR _task1 THEN 2 ELSE 1 END AS _cfrom
  FROM ov_flags
), ov_parsed AS (
  SELECT *, _dur AS p_duration,
    CASE WHEN _dur IS NOT NULL AND (_r2 OR _r3) THEN CAST(_t1_int AS INTEGER) END AS p_category,
    CASE WHEN _dur IS NOT NULL AND _r2 THEN lower(_t2) WHEN _dur IS NOT NULL AND _r4 THEN lower(_t1) END AS p_task,
    CASE WHEN _dur IS NOT NULL
         THEN regexp_replace(array_to_string(list_slice(_t, _cfrom + 1, _n), ' '), '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS p_comment,
    CASE WHEN _dur IS NULL THEN 'not_a_number' WHEN isnan(_dur) THEN 'nan'
         WHEN _dur > 9 THEN 'too_long' WHEN _dur < 0 THEN 'negative' END AS p_reject
  FROM ov_ruled
), applied0 AS (
  SELECT owner_id, event_id, date, start_ts, end_ts,
    reply IS NULL OR trim(reply, ' ') = '' AS blank,
    duration AS e_duration, category AS e_category, comment AS e_comment,
    p_duration, p_category, p_task, p_comment, p_reject
  FROM ov_parsed
), applied AS (
  SELECT owner_id, event_id, date, start_ts, end_ts,
    CASE WHEN blank THEN e_duration WHEN p_reject IS NULL THEN p_duration END AS duration,
    CASE WHEN blank THEN e_category WHEN p_reject IS NULL THEN coalesce(p_category, e_category) END AS category,
    CASE WHEN NOT blank AND p_reject IS NULL THEN p_task END AS task,
    CASE WHEN blank THEN e_comment WHEN p_reject IS NULL THEN CASE WHEN p_comment <> '' THEN p_comment ELSE e_comment END END AS comment,
    CASE WHEN NOT blank THEN p_reject END AS reject_reason
  FROM applied0
), overridden AS (
  SELECT * FROM applied WHERE duration IS NULL OR duration <> 0
)
SELECT owner_id, event_id, date, duration, category, task, comment, reject_reason FROM overridden
