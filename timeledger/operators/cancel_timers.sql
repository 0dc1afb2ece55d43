-- The ledger without the latest open timer of cancelling owners.
WITH open_timers AS (
  SELECT f.* FROM time_log f JOIN sessions s ON f.owner_id = s.owner_id AND f.session_id = s.id
  WHERE f.duration = 0 AND f.end_ts IS NULL AND s.input_type = 'command'
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY id DESC) AS rn FROM open_timers) WHERE rn = 1
)
SELECT * FROM time_log WHERE (owner_id, id) NOT IN (SELECT (owner_id, id) FROM latest WHERE owner_id IN (SELECT owner_id FROM timer_events WHERE action = 'cancel'))
