-- Finished timer entries.
WITH events AS (
  SELECT DISTINCT ON (seq) * FROM timer_events
), steps AS (
  SELECT *, CASE WHEN action = 'start' THEN 1 ELSE -1 END AS step FROM events
), runs AS (
  SELECT *, sum(step) OVER w AS run, min(run0) OVER w AS run_min FROM (
    SELECT *, sum(step) OVER (PARTITION BY owner_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run0 FROM steps
  ) WINDOW w AS (PARTITION BY owner_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), depths AS (
  SELECT *, run - least(0, run_min) AS depth FROM runs
), levels AS (
  SELECT *, CASE WHEN action = 'start' THEN depth
                 ELSE coalesce(lag(depth) OVER (PARTITION BY owner_id ORDER BY ts, seq), 0) END AS level
  FROM depths
), nexts AS (
  SELECT *, lead(seq) OVER (PARTITION BY owner_id, level ORDER BY ts, seq) AS next_seq,
         lead(action) OVER (PARTITION BY owner_id, level ORDER BY ts, seq) AS next_action
  FROM levels WHERE level > 0
), pairs AS (
  SELECT owner_id, seq AS start_seq,
         CASE WHEN next_action IN ('stop', 'cancel') THEN next_seq END AS end_seq,
         CASE WHEN next_action IN ('stop', 'cancel') THEN next_action END AS end_action,
         next_action IS NULL OR next_action = 'start' AS open
  FROM nexts WHERE action = 'start'
), argline AS (
  SELECT *, '0 ' || coalesce(args, '') AS argtext FROM events
), ta_cat_keys AS (
  SELECT DISTINCT try_cast(user_key AS BIGINT) AS k FROM categories WHERE regexp_full_match(user_key, '[+-]?[0-9]+')
), ta_task_keys AS (
  SELECT DISTINCT user_key AS k FROM tasks WHERE user_key IS NOT NULL
), ta_tok AS (
  SELECT *, string_split(argtext, ' ') AS _t FROM argline
), ta_tok2 AS (
  SELECT *, len(_t) AS _n, _t[2] AS _t1, _t[3] AS _t2,
    CASE WHEN regexp_full_match(_t[2], '[+-]?[0-9]+') THEN try_cast(_t[2] AS BIGINT) END AS _t1_int,
    CASE WHEN regexp_full_match(_t[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           OR regexp_full_match(lower(_t[1]), '[+-]?(nan|inf|infinity)') THEN try_cast(_t[1] AS DOUBLE) END AS _dur
  FROM ta_tok
), ta_flags AS (
  SELECT *, coalesce(_t1_int IN (SELECT k FROM ta_cat_keys), false) AS _cat1,
         coalesce(lower(_t1) IN (SELECT k FROM ta_task_keys), false) AS _task1,
         coalesce(lower(_t2) IN (SELECT k FROM ta_task_keys), false) AS _task2
  FROM ta_tok2
), ta_ruled AS (
  SELECT *, _n > 1 AND _cat1 AND _task2 AS _r2, _n > 1 AND _cat1 AND NOT _task2 AS _r3, _n > 1 AND NOT _cat1 AND _task1 AS _r4,
         CASE WHEN _n <= 1 THEN _n WHEN _cat1 AND _task2 THEN 3 WHEN _cat1 OR _task1 THEN 2 ELSE 1 END AS _cfrom
  FROM ta_flags
), ta_parsed AS (
  SELECT *, _dur AS p_duration,
    CASE WHEN _dur IS NOT NULL AND (_r2 OR _r3) THEN CAST(_t1_int AS INTEGER) END AS p_category,
    CASE WHEN _dur IS NOT NULL AND _r2 THEN lower(_t2) WHEN _dur IS NOT NULL AND _r4 THEN lower(_t1) END AS p_task,
    CASE WHEN _dur IS NOT NULL
         THEN regexp_replace(array_to_string(list_slice(_t, _cfrom + 1, _n), ' '), '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS p_comment,
    CASE WHEN _dur IS NULL THEN 'not_a_number' WHEN isnan(_dur) THEN 'nan'
         WHEN _dur > 9 THEN 'too_long' WHEN _dur < 0 THEN 'negative' END AS p_reject
  FROM ta_ruled
), closed AS (
  SELECT p.owner_id, p.start_seq, p.end_seq AS stop_seq, s.ts AS start_ts, e.ts AS end_ts, CAST(e.ts AS DATE) AS date,
         date_diff('microsecond', s.ts, e.ts) / 3.6e9 AS duration,
         coalesce(e.p_category, s.p_category, 2) AS category, coalesce(e.p_task, s.p_task, 'd') AS task,
         nullif(concat_ws(' ', nullif(s.p_comment, ''), nullif(e.p_comment, '')), '') AS comment
  FROM pairs p JOIN ta_parsed s ON p.start_seq = s.seq JOIN ta_parsed e ON p.end_seq = e.seq
  WHERE p.end_action = 'stop'
)
SELECT * FROM closed
