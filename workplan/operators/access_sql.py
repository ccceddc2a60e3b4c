"""DuckDB statements that state what the account and session queries return.

Session ids are left out: their form is the implementation's own.
"""

from __future__ import annotations

EVENTS_CTES = """
WITH ev AS (SELECT DISTINCT * FROM auth_events),
st AS (SELECT * FROM ev WHERE action IN ('login', 'logout')),
firsts AS (
  SELECT username, min(user_id) AS user_id FROM users WHERE username IS NOT NULL AND user_id IS NOT NULL GROUP BY username
),
accounts AS (SELECT u.username, u.user_id, u.full_name, u.avatar, u.is_active FROM users u JOIN firsts USING (username, user_id))
"""

FIRST_USER_PER_USERNAME_SQL = EVENTS_CTES + "SELECT username, user_id, full_name, avatar FROM accounts"

ATTACH_USER_PROFILE_SQL = EVENTS_CTES + """
SELECT e.event_id, e.username, e.ts, a.full_name, a.avatar, a.user_id IS NOT NULL AS known
FROM ev e LEFT JOIN accounts a USING (username) WHERE e.action = 'login'"""

LOGIN_SESSION_FIELDS_SQL = EVENTS_CTES + """
SELECT event_id, username, ts AS created_at, ts + INTERVAL 8 HOURS AS expires_at FROM ev WHERE action = 'login'"""

CURRENT_SESSIONS_SQL = EVENTS_CTES + """,
last AS (SELECT username, arg_max(event_id, (ts, event_id)) AS event_id FROM st GROUP BY username)
SELECT s.username AS user_id, s.event_id AS login_event_id, s.ts AS created_at, s.ts + INTERVAL 8 HOURS AS expires_at
FROM last JOIN st s USING (username, event_id) WHERE s.action = 'login'"""

REBUILD_SESSION_TABLE_SQL = EVENTS_CTES + """,
last AS (SELECT username, arg_max(event_id, (ts, event_id)) AS event_id FROM st GROUP BY username)
SELECT user_id, created_at, expires_at FROM sessions WHERE user_id NOT IN (SELECT username FROM last) OR user_id IS NULL
UNION ALL
SELECT s.username, s.ts, s.ts + INTERVAL 8 HOURS FROM last JOIN st s USING (username, event_id) WHERE s.action = 'login'"""

GATE_ACCESS_REQUESTS_SQL = EVENTS_CTES + """
SELECT r.event_id, r.username, r.ts,
  coalesce((SELECT arg_max(s.action = 'login' AND r.ts < s.ts + INTERVAL 8 HOURS, (s.ts, s.event_id)) FROM st s
            WHERE s.username = r.username AND (s.ts, s.event_id) < (r.ts, r.event_id)), false) AS valid
FROM ev r WHERE r.action = 'request'"""

GATE_MERGE_REQUESTS_SQL = EVENTS_CTES + """
SELECT m.request_id, m.received_at, m.username,
  coalesce((SELECT arg_max(s.action = 'login' AND m.received_at < s.ts + INTERVAL 8 HOURS, (s.ts, s.event_id)) FROM st s
            WHERE s.username = m.username AND s.ts <= m.received_at), false) AS valid
FROM (SELECT DISTINCT * FROM merge_requests) m"""

SESSION_TABLE_ANOMALIES_SQL = """
WITH s AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM sessions),
p AS (
  SELECT session_id, user_id, list_sort(list_filter([
      CASE WHEN user_id IS NOT NULL AND n > 1 THEN 'duplicate_user' END,
      CASE WHEN expires_at IS NULL THEN 'null_expiry' END,
      CASE WHEN expires_at IS NOT NULL AND expires_at <> created_at + INTERVAL 8 HOURS THEN 'bad_expiry' END],
    lambda x: x IS NOT NULL)) AS problems
  FROM s
)
SELECT * FROM p WHERE len(problems) > 0"""

EXPIRED_SESSIONS_SQL = """
SELECT session_id, user_id, expires_at FROM sessions WHERE expires_at <= (SELECT max(created_at) FROM sessions)"""

SESSION_DURATIONS_SQL = EVENTS_CTES + """,
nx AS (
  SELECT *, lead(ts) OVER w AS next_ts, lead(action) OVER w AS next_action FROM st
  WINDOW w AS (PARTITION BY username ORDER BY ts, event_id)
),
ended AS (
  SELECT event_id, username, ts,
    CASE WHEN next_ts IS NOT NULL AND next_ts < ts + INTERVAL 8 HOURS THEN next_ts ELSE ts + INTERVAL 8 HOURS END AS ended_at,
    CASE WHEN next_ts IS NOT NULL AND next_ts < ts + INTERVAL 8 HOURS THEN next_action || '' ELSE 'expired' END AS reason
  FROM nx WHERE action = 'login'
)
SELECT e.event_id, e.username, e.ended_at,
  CASE WHEN e.reason = 'login' THEN 'relogin' ELSE e.reason END AS end_reason,
  CAST(floor(epoch_us(e.ended_at - e.ts) / 1000000) AS BIGINT) AS duration_s,
  (SELECT count(*) FROM ev r WHERE r.action = 'request' AND r.username = e.username AND r.ts >= e.ts AND r.ts < e.ended_at) AS n_requests
FROM ended e"""

DAILY_ACCESS_ACTIVITY_SQL = EVENTS_CTES + """
SELECT CAST(ts AS DATE) AS day,
  count(*) FILTER (WHERE action = 'login') AS n_login,
  count(*) FILTER (WHERE action = 'logout') AS n_logout,
  count(*) FILTER (WHERE action = 'request') AS n_request,
  count(DISTINCT username) AS n_users,
  count(DISTINCT username) FILTER (WHERE username NOT IN (SELECT username FROM users WHERE username IS NOT NULL)) AS n_unknown_users
FROM ev GROUP BY ALL"""

DORMANT_ACCOUNTS_SQL = EVENTS_CTES + """
SELECT a.username, a.user_id, l.last_login, a.is_active
FROM accounts a LEFT JOIN (SELECT username, max(ts) AS last_login FROM ev WHERE action = 'login' GROUP BY username) l USING (username)
WHERE l.last_login IS NULL OR l.last_login < (SELECT max(ts) FROM auth_events) - INTERVAL 90 DAYS"""

LOAD_USERS_SQL = "SELECT * EXCLUDE (password) FROM users"
STREAM_SESSION_STATE_SQL = CURRENT_SESSIONS_SQL
STREAM_REQUEST_GATING_SQL = GATE_ACCESS_REQUESTS_SQL
STREAM_MERGE_REQUEST_INTAKE_SQL = "SELECT DISTINCT * FROM merge_requests"

PEAK_LIVE_SESSIONS_SQL = f"""
WITH live AS (
  SELECT l.ts, d.ended_at FROM ({SESSION_DURATIONS_SQL}) d JOIN (SELECT DISTINCT event_id, ts FROM auth_events) l USING (event_id)
  WHERE l.ts < d.ended_at
),
moments AS (
  SELECT ts FROM live UNION SELECT CAST(CAST(ended_at AS DATE) AS TIMESTAMP) FROM live WHERE CAST(ended_at AS DATE) > CAST(ts AS DATE)
),
counted AS (SELECT m.ts, (SELECT count(*) FROM live l WHERE l.ts <= m.ts AND m.ts < l.ended_at) AS n FROM moments m)
SELECT CAST(ts AS DATE) AS day, max(n) AS peak, arg_max(ts, (n, -epoch_us(ts))) AS peak_at
FROM counted WHERE n > 0 GROUP BY CAST(ts AS DATE)"""
