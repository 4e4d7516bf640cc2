"""Independent DuckDB SQL for the jobs whose result SQL can state exactly.

Each constant is a full query over the desk tables registered as views under
their own names (``tickets``, ``journal``, ...). The tests run them in DuckDB
and compare with the Spark jobs. Payload targets are read with regular
expressions here, so the two sides share no parsing code.
"""

from __future__ import annotations

# as_of 2024-09-01 00:00:00 minus three years.
_LOOKBACK = "TIMESTAMP '2021-09-01 00:00:00'"
_AS_OF = "TIMESTAMP '2024-09-01 00:00:00'"
_GUID = "'^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'"
_INTERACTIONS = "(4, 7, 8, 9, 11, 33, 34, 66, 67, 68, 69, 82, 83, 84)"

# Journal rows with lower-cased GUIDs and the first and second fragment targets.
JOURNAL_FRAGMENTS_CTE = f"""
j0 AS (
  SELECT lower(id) AS id, lower(object_id) AS object_id, created_at, lower(creator) AS creator,
         action, solution_params AS p
  FROM journal
),
j1 AS (
  SELECT *,
    CASE WHEN p IS NOT NULL
          AND regexp_matches(p, '^\\s*(<\\?xml[^>]*\\?>)?\\s*<parameters[\\s/>]')
          AND (regexp_matches(p, '</parameters>\\s*$')
               OR regexp_matches(p, '^\\s*(<\\?xml[^>]*\\?>)?\\s*<parameters\\s*/>\\s*$'))
         THEN regexp_extract_all(p, '<fragmentId>([^<]*)</fragmentId>', 1) END AS frags
  FROM j0
),
jf AS (
  SELECT id, object_id, created_at, creator, action, p,
    CASE WHEN regexp_matches(trim(frags[1]), {_GUID}) THEN lower(trim(frags[1])) END AS f1,
    CASE WHEN regexp_matches(trim(frags[2]), {_GUID}) THEN lower(trim(frags[2])) END AS f2
  FROM j1
)"""

TICKETS_CTE = """
t AS (
  SELECT lower(id) AS id, lower(object_id) AS object_id, created_at, closed_at,
         lower(recipient_role) AS recipient_role, lower(sla_id) AS sla_id, priority,
         (as_ticket IS NOT NULL OR as_incident IS NOT NULL OR as_service_request IS NOT NULL) AS reportable
  FROM tickets
),
st AS (SELECT lower(object_id) AS object_id, state FROM ticket_states)"""

ROLE_EVENTS_CTE = """
ra AS (
  SELECT DISTINCT object_id, created_at AS valid_from, CASE WHEN action = 74 THEN f2 ELSE f1 END AS role_id
  FROM jf WHERE action IN (1, 19, 3, 30, 74)
)"""

RELEVANT_CTE = """
fls AS (SELECT DISTINCT lower(id) AS role_id FROM support_roles WHERE support_role_type = 10),
dflt AS (
  SELECT lower(default_ticket_role) AS r FROM desk_config
  UNION SELECT lower(default_incident_role) FROM desk_config
  UNION SELECT lower(default_request_role) FROM desk_config
),
rel AS (
  SELECT ra.object_id, ra.valid_from, ra.role_id,
         CASE WHEN fls.role_id IS NOT NULL THEN 1 ELSE 0 END AS is_first_level
  FROM ra LEFT JOIN fls ON ra.role_id = fls.role_id
  WHERE ra.role_id IS NOT NULL
    AND (fls.role_id IS NOT NULL OR ra.role_id NOT IN (SELECT r FROM dflt))
)"""

INTERACTIONS_CTE = f"""
ia AS (
  SELECT DISTINCT jf.object_id, jf.created_at AS "at", jf.creator AS user_id
  FROM jf JOIN (SELECT DISTINCT object_id FROM t WHERE reportable) rt ON jf.object_id = rt.object_id
  WHERE jf.creator IS NOT NULL AND jf.created_at >= {_LOOKBACK} AND jf.action IN {_INTERACTIONS}
)"""

JOURNAL_TARGETS = f"""
WITH {JOURNAL_FRAGMENTS_CTE}
SELECT id, action, f1 AS fragment_1, f2 AS fragment_2 FROM jf
"""

ROLE_ASSIGNMENTS = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {ROLE_EVENTS_CTE}
SELECT object_id, valid_from, role_id FROM ra
"""

TICKET_PARTICIPANTS = f"""
WITH {JOURNAL_FRAGMENTS_CTE}
SELECT DISTINCT object_id,
       CASE WHEN action = 2 THEN f1 WHEN action = 30 THEN f2 ELSE creator END AS user_id
FROM jf WHERE action IN (7, 8, 11, 84, 2, 30)
"""

PARTICIPANT_COUNTS = f"""
WITH {JOURNAL_FRAGMENTS_CTE},
pa AS (
  SELECT DISTINCT object_id,
         CASE WHEN action = 2 THEN f1 WHEN action = 30 THEN f2 ELSE creator END AS user_id
  FROM jf WHERE action IN (7, 8, 11, 84, 2, 30)
)
SELECT object_id, count(DISTINCT user_id) AS n_users FROM pa WHERE user_id IS NOT NULL GROUP BY object_id
"""

SINGLE_CONTACT_RESOLUTION = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {TICKETS_CTE},
pa AS (
  SELECT DISTINCT object_id,
         CASE WHEN action = 2 THEN f1 WHEN action = 30 THEN f2 ELSE creator END AS user_id
  FROM jf WHERE action IN (7, 8, 11, 84, 2, 30)
),
cnt AS (SELECT object_id, count(DISTINCT user_id) AS n FROM pa WHERE user_id IS NOT NULL GROUP BY object_id)
SELECT t.id,
       CASE WHEN st.state = 204 THEN 1 ELSE 0 END AS is_closed,
       CASE WHEN st.state = 204 AND cnt.n = 1 THEN 1 ELSE 0 END AS is_single_contact_resolution
FROM t JOIN st ON t.object_id = st.object_id JOIN cnt ON t.object_id = cnt.object_id
WHERE t.created_at >= {_LOOKBACK} AND t.reportable
"""

FIRST_LEVEL_RESOLUTION = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {TICKETS_CTE}, {ROLE_EVENTS_CTE}, {RELEVANT_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY valid_from, role_id) AS rk FROM rel
),
stats AS (
  SELECT object_id,
         max(CASE WHEN rk = 1 THEN is_first_level ELSE 0 END) AS started,
         max(1 - is_first_level) AS has_non_fls
  FROM ranked GROUP BY object_id
)
SELECT t.id,
       CASE WHEN st.state = 204 THEN 1 ELSE 0 END AS is_closed,
       stats.started AS is_created_for_fls,
       CASE WHEN stats.started = 1 AND stats.has_non_fls = 0 AND st.state = 204 THEN 1 ELSE 0 END AS is_fls_resolution,
       CASE WHEN stats.started = 1 AND stats.has_non_fls = 1 THEN 1 ELSE 0 END AS is_escalated
FROM t JOIN st ON t.object_id = st.object_id JOIN stats ON t.object_id = stats.object_id
WHERE t.created_at >= {_LOOKBACK} AND t.reportable
"""

RELEVANT_ROLES = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {ROLE_EVENTS_CTE}, {RELEVANT_CTE}
SELECT object_id, valid_from, role_id, is_first_level FROM rel
"""

RANKED_ROLES = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {ROLE_EVENTS_CTE}, {RELEVANT_CTE}
SELECT object_id, valid_from, role_id,
       CAST(row_number() OVER (PARTITION BY object_id ORDER BY valid_from, role_id) AS INTEGER) AS rank
FROM rel
"""

TICKET_ROLE_STATS = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {ROLE_EVENTS_CTE}, {RELEVANT_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY valid_from, role_id) AS rk FROM rel)
SELECT object_id,
       max(CASE WHEN rk = 1 THEN is_first_level ELSE 0 END) AS started_in_fls,
       max(1 - is_first_level) AS has_non_fls
FROM ranked GROUP BY object_id
"""

DEFAULT_ROLES = """
SELECT lower(default_ticket_role) AS role_id FROM desk_config
UNION SELECT lower(default_incident_role) FROM desk_config
UNION SELECT lower(default_request_role) FROM desk_config
"""

FIRST_LEVEL_ROLES = "SELECT lower(id) AS role_id FROM support_roles WHERE support_role_type = 10"

ROLE_HISTORY = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {TICKETS_CTE}, {ROLE_EVENTS_CTE}
SELECT object_id, valid_from, role_id FROM ra
UNION
SELECT object_id, coalesce(closed_at, {_AS_OF}), recipient_role FROM t WHERE recipient_role IS NOT NULL
"""

PADDED_ROLES = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {TICKETS_CTE}, {ROLE_EVENTS_CTE}
SELECT t.object_id, max(ra.valid_from) AS valid_from, t.recipient_role AS role_id
FROM t JOIN ra ON t.object_id = ra.object_id
WHERE t.recipient_role IS NOT NULL
GROUP BY t.object_id, t.recipient_role
"""

AGENT_INTERACTIONS = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {TICKETS_CTE}
SELECT jf.object_id, jf.created_at AS "at", jf.creator AS user_id
FROM jf WHERE jf.creator IS NOT NULL AND jf.created_at >= {_LOOKBACK} AND jf.action IN {_INTERACTIONS}
  AND jf.object_id IN (SELECT object_id FROM t WHERE reportable)
"""

ACTIVE_AGENTS = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {TICKETS_CTE}, {ROLE_EVENTS_CTE}, {INTERACTIONS_CTE},
pad AS (
  SELECT t.object_id, max(ra.valid_from) AS valid_from, t.recipient_role AS role_id
  FROM t JOIN ra ON t.object_id = ra.object_id
  WHERE t.recipient_role IS NOT NULL GROUP BY t.object_id, t.recipient_role
)
SELECT CAST(ia.at AS DATE) AS date, ia.user_id, pad.role_id, count(*) AS journal_interactions
FROM ia JOIN pad ON ia.object_id = pad.object_id AND pad.valid_from <= ia.at
GROUP BY 1, 2, 3
ORDER BY date DESC, user_id, role_id
"""

# Timeline attribution written as "latest event at or before" with a window over the join.
_TIMELINE_CTE = f"""
tl0 AS (SELECT object_id, valid_from, role_id FROM ra WHERE role_id IS NOT NULL),
tl AS (
  SELECT * FROM tl0
  UNION ALL
  SELECT object_id, created_at, recipient_role FROM t
  WHERE recipient_role IS NOT NULL AND object_id NOT IN (SELECT object_id FROM tl0)
),
att AS (
  SELECT ia.object_id, ia.at, ia.user_id, tl.role_id,
         row_number() OVER (PARTITION BY ia.object_id, ia.at, ia.user_id
                            ORDER BY tl.valid_from DESC, tl.role_id DESC) AS rn
  FROM ia JOIN tl ON ia.object_id = tl.object_id AND tl.valid_from <= ia.at
)"""

ACTIVE_AGENTS_TIMELINE = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {TICKETS_CTE}, {ROLE_EVENTS_CTE}, {INTERACTIONS_CTE}, {_TIMELINE_CTE}
SELECT CAST("at" AS DATE) AS date, user_id, role_id, count(*) AS journal_interactions
FROM att WHERE rn = 1 GROUP BY 1, 2, 3
"""

ROLE_AS_OF = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {TICKETS_CTE}, {ROLE_EVENTS_CTE}, {INTERACTIONS_CTE},
tl AS (SELECT object_id, valid_from, role_id FROM ra WHERE role_id IS NOT NULL),
att AS (
  SELECT ia.object_id, ia.at, ia.user_id, tl.role_id,
         row_number() OVER (PARTITION BY ia.object_id, ia.at, ia.user_id
                            ORDER BY tl.valid_from DESC, tl.role_id DESC) AS rn
  FROM ia JOIN tl ON ia.object_id = tl.object_id AND tl.valid_from <= ia.at
)
SELECT object_id, "at", user_id, role_id FROM att WHERE rn = 1
"""

RECENT_TICKETS = f"SELECT lower(id) AS id, lower(object_id) AS object_id, created_at FROM tickets WHERE created_at >= {_LOOKBACK}"

REPORTABLE_TICKETS = """
SELECT lower(id) AS id, lower(object_id) AS object_id,
       CASE WHEN as_ticket IS NOT NULL THEN 'ticket'
            WHEN as_incident IS NOT NULL THEN 'incident'
            ELSE 'service_request' END AS kind
FROM tickets
WHERE as_ticket IS NOT NULL OR as_incident IS NOT NULL OR as_service_request IS NOT NULL
"""

TICKET_STATUS = f"""
WITH {TICKETS_CTE}
SELECT t.id, t.object_id, CASE WHEN st.state = 204 THEN 1 ELSE 0 END AS is_closed
FROM t JOIN st ON t.object_id = st.object_id
"""

SLA_PROFILES = """
SELECT lower(s.id) AS sla_id, l.priority, lower(p.object_id) AS profile_object_id, z.zone_name, z.iana_id
FROM slas s
JOIN sla_levels l ON lower(s.object_id) = lower(l.object_id)
JOIN time_profiles p ON lower(l.time_profile_id) = lower(p.id)
JOIN time_zones z ON p.time_zone = z.value
"""

WORKING_HOURS = """
SELECT lower(p.object_id) AS profile_object_id, w.weekday,
       CAST(min(w.start_min) % 1440 AS INTEGER) AS from_min,
       CAST(max(w.end_min) % 1440 AS INTEGER) AS until_min
FROM working_slots w JOIN (SELECT DISTINCT object_id FROM time_profiles) p
  ON lower(w.object_id) = lower(p.object_id)
WHERE w.start_min IS NOT NULL AND w.end_min IS NOT NULL
GROUP BY 1, 2
"""

JOURNAL_DEDUP = """
SELECT lower(id) AS id, any_value(lower(object_id)) AS object_id, any_value(created_at) AS created_at,
       any_value(lower(creator)) AS creator, any_value(action) AS action,
       any_value(solution_params) AS solution_params, count(*) AS n_copies
FROM journal GROUP BY lower(id)
"""


# --- business time -----------------------------------------------------------------------

PROFILES_CTE = """
prof AS (
  SELECT lower(s.id) AS sla_id, l.priority, lower(p.object_id) AS profile_object_id, z.zone_name, z.iana_id
  FROM slas s
  JOIN sla_levels l ON lower(s.object_id) = lower(l.object_id)
  JOIN time_profiles p ON lower(l.time_profile_id) = lower(p.id)
  JOIN time_zones z ON p.time_zone = z.value
),
wh AS (
  SELECT lower(p.object_id) AS profile_object_id, w.weekday,
         CAST(min(w.start_min) % 1440 AS INTEGER) AS from_min,
         CAST(max(w.end_min) % 1440 AS INTEGER) AS until_min
  FROM working_slots w JOIN (SELECT DISTINCT object_id FROM time_profiles) p
    ON lower(w.object_id) = lower(p.object_id)
  WHERE w.start_min IS NOT NULL AND w.end_min IS NOT NULL
  GROUP BY 1, 2
)"""


def _local_times_cte(end_expr: str, where: str) -> str:
    """Recent tickets with an SLA and an end time, converted from UTC to each matching profile's zone."""
    return f"""
lt AS (
  SELECT t.id, p.profile_object_id,
         timezone(p.iana_id, t.created_at AT TIME ZONE 'UTC') AS start_local,
         timezone(p.iana_id, {end_expr} AT TIME ZONE 'UTC') AS end_local
  FROM t JOIN prof p ON t.sla_id = p.sla_id AND t.priority = p.priority
  WHERE t.sla_id IS NOT NULL AND t.created_at >= {_LOOKBACK} AND {where}
)"""


def _local_times(end_expr: str, where: str) -> str:
    """Local times, one row per local day, the day's window, and the minutes worked that day."""
    return _local_times_cte(end_expr, where) + """,
days AS (
  SELECT lt.*, CAST(g.d AS DATE) AS date, CAST(isodow(CAST(g.d AS DATE)) AS INTEGER) AS weekday
  FROM lt, generate_series(CAST(greatest(CAST(start_local AS DATE), DATE '2010-01-01') AS TIMESTAMP),
                           CAST(least(CAST(end_local AS DATE), DATE '2099-12-31') AS TIMESTAMP),
                           INTERVAL 1 DAY) AS g(d)
),
sd AS (
  SELECT days.*, wh.from_min, wh.until_min
  FROM days LEFT JOIN wh ON days.profile_object_id = wh.profile_object_id AND days.weekday = wh.weekday
),
tod AS (
  SELECT *,
    (epoch_us(start_local) - epoch_us(date_trunc('day', start_local))) / 60000000.0 AS s,
    (epoch_us(end_local) - epoch_us(date_trunc('day', end_local))) / 60000000.0 AS e
  FROM sd
),
span AS (
  SELECT *,
    CASE WHEN from_min IS NULL OR until_min IS NULL THEN NULL
         WHEN date = CAST(start_local AS DATE) THEN
           CASE WHEN from_min > s THEN from_min WHEN until_min < s THEN until_min ELSE s END
         ELSE from_min END AS eff_start,
    CASE WHEN from_min IS NULL OR until_min IS NULL THEN NULL
         WHEN date = CAST(end_local AS DATE) THEN
           CASE WHEN until_min < e THEN until_min WHEN from_min > e THEN from_min ELSE e END
         ELSE until_min END AS eff_end
  FROM tod
),
mins AS (SELECT *, CAST(floor(eff_end) - floor(eff_start) AS INTEGER) AS minutes FROM span)"""


_TURNAROUND_CTES = f"{TICKETS_CTE}, {PROFILES_CTE}, " + _local_times("t.closed_at", "t.closed_at IS NOT NULL")

LOCAL_TICKET_TIMES = f"""
WITH {TICKETS_CTE}, {PROFILES_CTE}, {_local_times_cte("t.closed_at", "t.closed_at IS NOT NULL")}
SELECT id, profile_object_id, start_local, end_local FROM lt
"""

TICKET_DAYS = f"""
WITH {_TURNAROUND_CTES}
SELECT id, profile_object_id, date, weekday FROM days
"""

SCHEDULED_DAYS = f"""
WITH {_TURNAROUND_CTES}
SELECT id, profile_object_id, date, weekday, from_min, until_min FROM sd
"""

DAILY_WORKING_SPAN = f"""
WITH {_TURNAROUND_CTES}
SELECT id, profile_object_id, date, CAST(eff_start AS DOUBLE) AS effective_start_min,
       CAST(eff_end AS DOUBLE) AS effective_end_min, minutes
FROM mins
"""

TICKET_TURNAROUND = f"""
WITH {_TURNAROUND_CTES}
SELECT id, min(start_local) AS start_local, min(end_local) AS end_local,
       CAST(coalesce(sum(minutes), 0) / 60.0 AS DECIMAL(10, 2)) AS net_hours,
       count(minutes) AS net_days
FROM mins GROUP BY id
"""

FIRST_RESPONSE_HOURS = f"""
WITH {JOURNAL_FRAGMENTS_CTE},
acc AS (SELECT object_id, min(created_at) AS accepted_at FROM jf WHERE action = 7 GROUP BY object_id),
t0 AS (
  SELECT lower(t.id) AS id, lower(t.object_id) AS object_id, t.created_at, acc.accepted_at,
         lower(t.sla_id) AS sla_id, t.priority
  FROM tickets t JOIN acc ON lower(t.object_id) = acc.object_id
),
t AS (SELECT * FROM t0), {PROFILES_CTE}, {_local_times("t.accepted_at", "t.accepted_at IS NOT NULL")}
SELECT id, CAST(coalesce(sum(minutes), 0) / 60.0 AS DECIMAL(10, 2)) AS response_hours FROM mins GROUP BY id
"""

_TARGETS_CTE = """
tgt AS (
  SELECT lower(s.id) AS sla_id, g.priority, max(g.solution_min) AS solution_min, max(g.reaction_min) AS reaction_min
  FROM slas s JOIN sla_targets g ON lower(s.object_id) = lower(g.object_id) GROUP BY 1, 2
),
hol AS (SELECT DISTINCT lower(object_id) AS profile_object_id, holiday_date FROM holidays)"""

# A calendar of every profile with a running total of working minutes; a target falls due on the
# first day whose total reaches it.
SOLUTION_DUE = f"""
WITH {TICKETS_CTE}, {PROFILES_CTE}, {_TARGETS_CTE},
led AS (
  SELECT p.profile_object_id, CAST(g.d AS DATE) AS date, coalesce(wh.from_min, 0) AS from_min,
         CASE WHEN wh.until_min > wh.from_min AND hol.holiday_date IS NULL THEN wh.until_min - wh.from_min ELSE 0 END AS w
  FROM (SELECT DISTINCT profile_object_id FROM prof) p,
       generate_series(TIMESTAMP '2021-08-01', TIMESTAMP '2027-12-31', INTERVAL 1 DAY) AS g(d)
  LEFT JOIN wh ON wh.profile_object_id = p.profile_object_id AND wh.weekday = isodow(CAST(g.d AS DATE))
  LEFT JOIN hol ON hol.profile_object_id = p.profile_object_id AND hol.holiday_date = CAST(g.d AS DATE)
),
cum AS (SELECT *, sum(w) OVER (PARTITION BY profile_object_id ORDER BY date) AS total FROM led),
op AS (
  SELECT DISTINCT t.id, p.profile_object_id, tgt.solution_min,
         date_trunc('minute', timezone(p.iana_id, t.created_at AT TIME ZONE 'UTC')) AS s,
         timezone(p.iana_id, {_AS_OF} AT TIME ZONE 'UTC') AS now_local
  FROM t JOIN prof p ON t.sla_id = p.sla_id AND t.priority = p.priority
  JOIN tgt ON t.sla_id = tgt.sla_id AND t.priority = tgt.priority
  WHERE t.closed_at IS NULL AND t.created_at BETWEEN {_LOOKBACK} AND {_AS_OF} AND tgt.solution_min IS NOT NULL
),
goal AS (
  SELECT op.*, c.total - c.w + least(greatest(date_diff('minute', CAST(c.date AS TIMESTAMP), s) - c.from_min, 0), c.w) + solution_min AS x
  FROM op JOIN cum c ON c.profile_object_id = op.profile_object_id AND c.date = CAST(s AS DATE)
),
due AS (
  SELECT id, g.profile_object_id, any_value(now_local) AS now_local,
         arg_min(CAST(c.date AS TIMESTAMP) + to_minutes(CAST(c.from_min + x - c.total + c.w AS BIGINT)), c.date) AS due_local
  FROM goal g LEFT JOIN cum c ON c.profile_object_id = g.profile_object_id AND c.date >= CAST(s AS DATE) AND c.total >= x AND c.w > 0
  GROUP BY 1, 2
)
SELECT id, profile_object_id, due_local, CASE WHEN due_local < now_local THEN 1 ELSE 0 END AS is_overdue FROM due
"""


def _late(measure: str, end_expr: str, target: str) -> str:
    """Working minutes of each ticket up to an end, day by day without holidays, beside its target."""
    return f"""
{measure} AS (
  WITH {_local_times(end_expr, f"{end_expr} IS NOT NULL")}
  SELECT m.id, coalesce(sum(m.minutes) FILTER (hol.holiday_date IS NULL), 0) AS minutes
  FROM mins m LEFT JOIN hol ON hol.profile_object_id = m.profile_object_id AND hol.holiday_date = m.date
  GROUP BY m.id
),
{measure}_by AS (
  SELECT t.sla_id, CAST(date_trunc('month', t.created_at) AS DATE) AS month, count(*) AS n,
         count(*) FILTER (x.minutes > tgt.{target}) AS late
  FROM {measure} x JOIN t ON x.id = t.id JOIN tgt ON t.sla_id = tgt.sla_id AND t.priority = tgt.priority
  WHERE tgt.{target} IS NOT NULL GROUP BY 1, 2
)"""


SLA_BREACH_RATE = f"""
WITH t0 AS (
  SELECT lower(t.id) AS id, t.created_at, t.closed_at, a.accepted_at, lower(t.sla_id) AS sla_id, t.priority
  FROM tickets t LEFT JOIN (SELECT lower(object_id) AS o, min(created_at) AS accepted_at FROM journal WHERE action = 7 GROUP BY 1) a
    ON lower(t.object_id) = a.o
),
t AS (SELECT * FROM t0), {PROFILES_CTE}, {_TARGETS_CTE},
{_late("solved", "t.closed_at", "solution_min")}, {_late("accepted", "t.accepted_at", "reaction_min")}
SELECT coalesce(s.sla_id, a.sla_id) AS sla_id, coalesce(s.month, a.month) AS month,
       coalesce(s.n, 0) AS n_tickets, coalesce(s.late, 0) AS n_breached, s.late / s.n AS breach_rate,
       coalesce(a.n, 0) AS n_responses, coalesce(a.late, 0) AS n_late_responses, a.late / a.n AS late_response_rate
FROM solved_by s FULL JOIN accepted_by a ON s.sla_id = a.sla_id AND s.month = a.month
"""

TURNAROUND_BY_SLA_PRIORITY = f"""
WITH {_TURNAROUND_CTES},
ta AS (
  SELECT id, CAST(coalesce(sum(minutes), 0) / 60.0 AS DECIMAL(10, 2)) AS net_hours, count(minutes) AS net_days
  FROM mins GROUP BY id
),
j AS (SELECT ta.*, t.sla_id, t.priority FROM ta JOIN t ON ta.id = t.id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sla_id, priority ORDER BY net_hours) AS rn,
                  count(*) OVER (PARTITION BY sla_id, priority) AS n FROM j)
SELECT sla_id, priority, count(*) AS n_tickets, CAST(sum(net_hours) AS DOUBLE) / count(*) AS avg_net_hours,
       max(net_hours) AS max_net_hours,
       max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN net_hours END) AS median_net_hours,
       sum(net_days) AS sum_net_days
FROM ranked GROUP BY sla_id, priority
"""

TURNAROUND_UNMATCHED = f"""
WITH {TICKETS_CTE}, {PROFILES_CTE},
c AS (SELECT * FROM t WHERE closed_at IS NOT NULL AND created_at >= {_LOOKBACK}),
m AS (
  SELECT c.id,
         bool_or(CAST(timezone(p.iana_id, c.closed_at AT TIME ZONE 'UTC') AS DATE)
                 >= CAST(timezone(p.iana_id, c.created_at AT TIME ZONE 'UTC') AS DATE)) AS any_forward
  FROM c JOIN prof p ON c.sla_id = p.sla_id AND c.priority = p.priority GROUP BY c.id
)
SELECT c.id,
       CASE WHEN c.sla_id IS NULL THEN 'no_sla'
            WHEN c.priority IS NULL THEN 'no_priority'
            WHEN m.id IS NULL THEN 'no_service_level'
            WHEN NOT m.any_forward THEN 'closed_before_created_day' END AS reason
FROM c LEFT JOIN m ON c.id = m.id
WHERE c.sla_id IS NULL OR c.priority IS NULL OR m.id IS NULL OR NOT m.any_forward
"""

CALENDAR_SERIES = """
WITH b AS (
  SELECT least(DATE '2010-01-01', min(d)) AS lo, greatest(DATE '2099-12-31', max(d)) AS hi
  FROM (SELECT CAST(created_at AS DATE) AS d FROM tickets UNION ALL SELECT CAST(closed_at AS DATE) FROM tickets) x
  WHERE d IS NOT NULL
)
SELECT CAST(date_diff('day', b.lo, CAST(g.d AS DATE)) AS INTEGER) AS day_index, CAST(g.d AS DATE) AS date,
       CAST(isodow(CAST(g.d AS DATE)) AS INTEGER) AS weekday
FROM b, generate_series(CAST(coalesce(b.lo, DATE '2010-01-01') AS TIMESTAMP),
                        CAST(coalesce(b.hi, DATE '2099-12-31') AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
"""

# --- backlogs and rollups ----------------------------------------------------------------

OPEN_BACKLOG_DAILY = """
WITH days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(TIMESTAMP '2021-09-01', TIMESTAMP '2024-08-31', INTERVAL 1 DAY) g(d))
SELECT days.date,
  (SELECT count(*) FROM tickets WHERE CAST(created_at AS DATE) = days.date) AS created,
  (SELECT count(*) FROM tickets WHERE CAST(closed_at AS DATE) = days.date) AS closed,
  (SELECT count(*) FROM tickets
    WHERE created_at < days.date + INTERVAL 1 DAY
      AND (closed_at IS NULL OR closed_at >= days.date + INTERVAL 1 DAY)) AS open_at_end
FROM days
"""

ROLE_BACKLOG_DAILY = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {TICKETS_CTE}, {ROLE_EVENTS_CTE},
tl0 AS (SELECT object_id, valid_from, role_id FROM ra WHERE role_id IS NOT NULL),
tl AS (
  SELECT * FROM tl0
  UNION ALL
  SELECT object_id, created_at, recipient_role FROM t
  WHERE recipient_role IS NOT NULL AND object_id NOT IN (SELECT object_id FROM tl0)
),
days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(TIMESTAMP '2024-06-01', TIMESTAMP '2024-08-31', INTERVAL 1 DAY) g(d)),
open_days AS (
  SELECT days.date, t.object_id FROM days JOIN t
    ON t.created_at < days.date + INTERVAL 1 DAY AND (t.closed_at IS NULL OR t.closed_at >= days.date + INTERVAL 1 DAY)
),
att AS (
  SELECT o.date, o.object_id, tl.role_id,
         row_number() OVER (PARTITION BY o.date, o.object_id ORDER BY tl.valid_from DESC, tl.role_id DESC) AS rn
  FROM open_days o JOIN tl ON o.object_id = tl.object_id AND tl.valid_from < o.date + INTERVAL 1 DAY
)
SELECT date, role_id, count(*) AS n_open FROM att WHERE rn = 1 GROUP BY date, role_id
"""

_FLS_FLAGS_CTE = f"""
{JOURNAL_FRAGMENTS_CTE}, {TICKETS_CTE}, {ROLE_EVENTS_CTE}, {RELEVANT_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY valid_from, role_id) AS rk FROM rel),
stats AS (
  SELECT object_id, max(CASE WHEN rk = 1 THEN is_first_level ELSE 0 END) AS started,
         max(1 - is_first_level) AS has_non_fls,
         max(CASE WHEN rk = 1 THEN role_id END) AS first_role
  FROM ranked GROUP BY object_id
),
flags AS (
  SELECT t.id, t.object_id, t.created_at, CASE WHEN st.state = 204 THEN 1 ELSE 0 END AS is_closed,
         stats.started AS is_created_for_fls, stats.first_role,
         CASE WHEN stats.started = 1 AND stats.has_non_fls = 0 AND st.state = 204 THEN 1 ELSE 0 END AS is_fls_resolution,
         CASE WHEN stats.started = 1 AND stats.has_non_fls = 1 THEN 1 ELSE 0 END AS is_escalated
  FROM t JOIN st ON t.object_id = st.object_id JOIN stats ON t.object_id = stats.object_id
  WHERE t.created_at >= {_LOOKBACK} AND t.reportable
)"""

RESOLUTION_RATES = f"""
WITH {_FLS_FLAGS_CTE}
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS n_tickets,
       sum(is_created_for_fls) AS n_created_for_fls,
       CASE WHEN sum(is_created_for_fls) > 0 THEN sum(is_fls_resolution) / sum(is_created_for_fls) END AS resolution_rate,
       CASE WHEN sum(is_created_for_fls) > 0 THEN sum(is_escalated) / sum(is_created_for_fls) END AS escalation_rate
FROM flags GROUP BY 1
"""

FLS_RATES_BY_ROLE = f"""
WITH {_FLS_FLAGS_CTE}
SELECT first_role AS role_id, count(*) AS n_created_for_fls, sum(is_fls_resolution) AS n_resolved,
       sum(is_escalated) AS n_escalated,
       sum(is_fls_resolution) / count(*) AS resolution_rate, sum(is_escalated) / count(*) AS escalation_rate
FROM flags WHERE is_created_for_fls = 1 GROUP BY first_role
"""

ESCALATION_DETAILS = f"""
WITH {_FLS_FLAGS_CTE},
f AS (SELECT object_id, valid_from, role_id FROM ranked WHERE rk = 1),
x AS (
  SELECT object_id, valid_from, role_id,
         row_number() OVER (PARTITION BY object_id ORDER BY valid_from, role_id) AS rn
  FROM rel WHERE is_first_level = 0
)
SELECT flags.id, f.role_id AS first_fls_role, f.valid_from AS first_at, x.role_id AS escalated_role,
       x.valid_from AS escalated_at, (epoch_us(x.valid_from) - epoch_us(f.valid_from)) / 3600000000.0 AS hours_to_escalation
FROM flags JOIN f ON flags.object_id = f.object_id JOIN x ON flags.object_id = x.object_id AND x.rn = 1
WHERE flags.is_escalated = 1
"""

ESCALATION_PATHS = f"""
WITH {_FLS_FLAGS_CTE},
e AS (
  SELECT flags.id, rel.valid_from, rel.role_id, rel.is_first_level,
         lag(rel.role_id) OVER (PARTITION BY flags.id ORDER BY rel.valid_from, rel.role_id) AS before
  FROM flags JOIN t ON t.id = flags.id JOIN rel ON rel.object_id = flags.object_id
  WHERE flags.is_escalated = 1 AND rel.valid_from <= t.closed_at
),
p AS (
  SELECT id, string_agg(role_id, '>' ORDER BY valid_from, role_id) AS path FROM e
  WHERE before IS DISTINCT FROM role_id GROUP BY id HAVING min(is_first_level) = 0
),
h AS (
  SELECT p.path, tt.net_hours, row_number() OVER (PARTITION BY p.path ORDER BY tt.net_hours) AS rn,
         count(*) OVER (PARTITION BY p.path) AS n
  FROM p JOIN ({TICKET_TURNAROUND}) tt ON tt.id = p.id
),
m AS (SELECT path, max(n) AS n_timed, max(CASE WHEN rn = (n + 1) // 2 THEN net_hours END) AS med FROM h GROUP BY path)
SELECT p.path, count(*) AS n_tickets, coalesce(max(m.n_timed), 0) AS n_timed, max(m.med) AS median_net_hours
FROM p LEFT JOIN m ON m.path = p.path GROUP BY p.path
"""

SINGLE_CONTACT_RATE_BY_MONTH = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {TICKETS_CTE},
pa AS (
  SELECT DISTINCT object_id, CASE WHEN action = 2 THEN f1 WHEN action = 30 THEN f2 ELSE creator END AS user_id
  FROM jf WHERE action IN (7, 8, 11, 84, 2, 30)
),
cnt AS (SELECT object_id, count(DISTINCT user_id) AS n FROM pa WHERE user_id IS NOT NULL GROUP BY object_id),
sc AS (
  SELECT t.created_at, CASE WHEN st.state = 204 THEN 1 ELSE 0 END AS is_closed,
         CASE WHEN st.state = 204 AND cnt.n = 1 THEN 1 ELSE 0 END AS single
  FROM t JOIN st ON t.object_id = st.object_id JOIN cnt ON t.object_id = cnt.object_id
  WHERE t.created_at >= {_LOOKBACK} AND t.reportable
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS n_tickets, sum(is_closed) AS n_closed,
       sum(single) AS n_single, CASE WHEN sum(is_closed) > 0 THEN sum(single) / sum(is_closed) END AS single_contact_rate
FROM sc GROUP BY 1
"""

SINGLE_CONTACT_RATE_BY_CHANNEL = f"""
WITH sc AS ({SINGLE_CONTACT_RESOLUTION}),
ch AS (
  SELECT lower(object_id) AS object_id, arg_min(action, (created_at, action)) AS action
  FROM journal WHERE action IN (1, 18, 19) GROUP BY 1
)
SELECT CAST(date_trunc('month', t.created_at) AS DATE) AS month,
       CASE ch.action WHEN 1 THEN 'desk' WHEN 19 THEN 'portal' WHEN 18 THEN 'mail' ELSE 'unknown' END AS channel,
       count(*) AS n_tickets, sum(sc.is_closed) AS n_closed, sum(sc.is_single_contact_resolution) AS n_single,
       CASE WHEN sum(sc.is_closed) > 0 THEN sum(sc.is_single_contact_resolution) / sum(sc.is_closed) END AS single_contact_rate
FROM sc JOIN tickets t ON lower(t.id) = sc.id LEFT JOIN ch ON ch.object_id = lower(t.object_id)
GROUP BY 1, 2
"""

TICKET_REPORT_MART = f"""
WITH ch AS (
  SELECT lower(object_id) AS object_id, arg_min(action, (created_at, action)) AS action
  FROM journal WHERE action IN (1, 18, 19) GROUP BY 1
)
SELECT lower(t.id) AS id, CAST(date_trunc('month', t.created_at) AS DATE) AS month,
       CASE WHEN as_ticket IS NOT NULL THEN 'ticket' WHEN as_incident IS NOT NULL THEN 'incident' ELSE 'service_request' END AS kind,
       CASE ch.action WHEN 1 THEN 'desk' WHEN 19 THEN 'portal' WHEN 18 THEN 'mail' ELSE 'unknown' END AS channel,
       lower(t.sla_id) AS sla_id, t.priority, lower(t.recipient_role) AS recipient_role,
       CASE WHEN s.object_id IS NOT NULL THEN CASE WHEN s.state = 204 THEN 1 ELSE 0 END END AS is_closed,
       f.is_created_for_fls, f.is_fls_resolution, f.is_escalated, sc.is_single_contact_resolution,
       tt.net_hours, tt.net_days, fr.response_hours
FROM tickets t
LEFT JOIN ch ON ch.object_id = lower(t.object_id)
LEFT JOIN ticket_states s ON lower(s.object_id) = lower(t.object_id)
LEFT JOIN ({FIRST_LEVEL_RESOLUTION}) f ON f.id = lower(t.id)
LEFT JOIN ({SINGLE_CONTACT_RESOLUTION}) sc ON sc.id = lower(t.id)
LEFT JOIN ({TICKET_TURNAROUND}) tt ON tt.id = lower(t.id)
LEFT JOIN ({FIRST_RESPONSE_HOURS}) fr ON fr.id = lower(t.id)
WHERE t.created_at >= {_LOOKBACK} AND (as_ticket IS NOT NULL OR as_incident IS NOT NULL OR as_service_request IS NOT NULL)
"""

# --- agents ------------------------------------------------------------------------------

AGENT_WEEKLY_WORKLOAD = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {TICKETS_CTE}, {INTERACTIONS_CTE}
SELECT user_id, CAST(date_trunc('week', "at") AS DATE) AS week_start, count(*) AS n_interactions,
       count(DISTINCT object_id) AS n_tickets, count(DISTINCT CAST("at" AS DATE)) AS n_active_days
FROM ia GROUP BY 1, 2
"""

INTERACTIONS_PER_TICKET = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {TICKETS_CTE}, {INTERACTIONS_CTE}
SELECT t.id, count(*) AS n_interactions, count(DISTINCT ia.user_id) AS n_agents,
       min(ia."at") AS first_at, max(ia."at") AS last_at
FROM ia JOIN t ON ia.object_id = t.object_id GROUP BY t.id
"""

TOP_AGENTS_BY_MONTH = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {TICKETS_CTE}, {INTERACTIONS_CTE},
per AS (SELECT CAST(date_trunc('month', "at") AS DATE) AS month, user_id, count(*) AS n FROM ia GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, user_id) AS rk FROM per)
SELECT month, CAST(rk AS INTEGER) AS rank, user_id, n AS n_interactions FROM r WHERE rk <= 10
"""

DISTINCT_AGENTS_DAILY = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {TICKETS_CTE}, {ROLE_EVENTS_CTE}, {INTERACTIONS_CTE},
pad AS (
  SELECT t.object_id, max(ra.valid_from) AS valid_from, t.recipient_role AS role_id
  FROM t JOIN ra ON t.object_id = ra.object_id
  WHERE t.recipient_role IS NOT NULL GROUP BY t.object_id, t.recipient_role
)
SELECT CAST(ia."at" AS DATE) AS date, pad.role_id, count(DISTINCT ia.user_id) AS n_agents, count(*) AS n_interactions
FROM ia JOIN pad ON ia.object_id = pad.object_id AND pad.valid_from <= ia."at"
GROUP BY 1, 2
"""

ROLE_ACTIVITY_MONTHLY = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {TICKETS_CTE}, {ROLE_EVENTS_CTE}, {INTERACTIONS_CTE},
tl AS (SELECT object_id, valid_from, role_id FROM ra WHERE role_id IS NOT NULL),
att AS (
  SELECT ia.object_id, ia."at", ia.user_id, tl.role_id,
         row_number() OVER (PARTITION BY ia.object_id, ia."at", ia.user_id
                            ORDER BY tl.valid_from DESC, tl.role_id DESC) AS rn
  FROM ia JOIN tl ON ia.object_id = tl.object_id AND tl.valid_from <= ia."at"
)
SELECT CAST(date_trunc('month', "at") AS DATE) AS month, role_id, count(*) AS n_interactions,
       count(DISTINCT user_id) AS n_agents, count(DISTINCT object_id) AS n_tickets
FROM att WHERE rn = 1 GROUP BY 1, 2
"""

# --- tickets and journal -----------------------------------------------------------------

TICKET_TYPE_MIX_MONTHLY = """
WITH first_create AS (
  SELECT lower(object_id) AS object_id, action,
         row_number() OVER (PARTITION BY lower(object_id) ORDER BY created_at, action) AS rn
  FROM journal WHERE action IN (1, 19, 18)
)
SELECT CAST(date_trunc('month', t.created_at) AS DATE) AS month,
       CASE WHEN as_ticket IS NOT NULL THEN 'ticket' WHEN as_incident IS NOT NULL THEN 'incident'
            WHEN as_service_request IS NOT NULL THEN 'service_request' ELSE 'other' END AS kind,
       CASE fc.action WHEN 1 THEN 'desk' WHEN 19 THEN 'portal' WHEN 18 THEN 'mail' ELSE 'unknown' END AS channel,
       count(*) AS n_tickets
FROM tickets t LEFT JOIN first_create fc ON lower(t.object_id) = fc.object_id AND fc.rn = 1
GROUP BY 1, 2, 3
"""

REOPENED_TICKETS = """
WITH c AS (SELECT DISTINCT lower(object_id) AS object_id, created_at FROM journal WHERE action = 8),
per AS (SELECT object_id, count(*) AS n, min(created_at) AS a, max(created_at) AS b FROM c GROUP BY object_id HAVING count(*) >= 2)
SELECT lower(t.id) AS id, per.n AS n_closes, per.a AS first_close_at, per.b AS last_close_at,
       (epoch_us(per.b) - epoch_us(per.a)) / 3600000000.0 AS reopen_hours
FROM tickets t JOIN per ON lower(t.object_id) = per.object_id
"""

TICKET_LIFECYCLE = """
WITH j AS (
  SELECT lower(id) AS id, any_value(lower(object_id)) AS object_id, any_value(created_at) AS created_at,
         any_value(action) AS action
  FROM journal GROUP BY lower(id)
),
per AS (
  SELECT object_id, min(CASE WHEN action = 7 THEN created_at END) AS a, min(CASE WHEN action = 84 THEN created_at END) AS r,
         max(CASE WHEN action = 8 THEN created_at END) AS c, count(*) AS n,
         count(CASE WHEN action IN (2, 3, 30, 74) THEN 1 END) AS f
  FROM j GROUP BY object_id
)
SELECT lower(t.id) AS id, t.created_at, t.closed_at, per.a AS first_accept_at, per.r AS first_resolve_at,
       per.c AS last_close_at, coalesce(per.n, 0) AS n_actions, coalesce(per.f, 0) AS n_forwards
FROM tickets t LEFT JOIN per ON lower(t.object_id) = per.object_id
"""

_SEQ_CTE = f"""
{JOURNAL_FRAGMENTS_CTE}, {ROLE_EVENTS_CTE},
tl AS (SELECT object_id, valid_from, role_id FROM ra WHERE role_id IS NOT NULL),
sq AS (
  SELECT *, lag(role_id) OVER w AS prev_role, lead(valid_from) OVER w AS next_at,
         first_value(role_id) OVER w AS first_role,
         row_number() OVER w AS rn
  FROM tl WINDOW w AS (PARTITION BY object_id ORDER BY valid_from, role_id)
)"""

ROLE_HANDOFFS = f"""
WITH {_SEQ_CTE}
SELECT prev_role AS from_role, role_id AS to_role, count(*) AS n_handoffs, count(DISTINCT object_id) AS n_tickets
FROM sq WHERE prev_role IS NOT NULL AND prev_role <> role_id GROUP BY 1, 2
"""

ROLE_DWELL_HOURS = f"""
WITH {_SEQ_CTE}, {TICKETS_CTE}
SELECT sq.object_id, sq.role_id,
       sum(epoch_us(coalesce(sq.next_at, greatest(coalesce(t.closed_at, {_AS_OF}), sq.valid_from)))
           - epoch_us(sq.valid_from)) / 3600000000.0 AS hours,
       count(*) AS n_spells
FROM sq JOIN t ON sq.object_id = t.object_id
GROUP BY 1, 2
"""

REASSIGNMENT_COUNTS = f"""
WITH {_SEQ_CTE}, {TICKETS_CTE},
left_at AS (SELECT object_id, min(rn) AS left_rn FROM sq WHERE role_id <> first_role GROUP BY object_id),
per AS (
  SELECT sq.object_id, count(*) AS n_events,
         count(CASE WHEN prev_role IS NOT NULL AND prev_role <> role_id THEN 1 END) AS n_changes,
         count(DISTINCT role_id) AS n_roles,
         max(CASE WHEN role_id = first_role AND rn > left_at.left_rn THEN 1 ELSE 0 END) AS returned
  FROM sq LEFT JOIN left_at ON sq.object_id = left_at.object_id GROUP BY sq.object_id
)
SELECT t.id, coalesce(per.n_events, 0) AS n_role_events, coalesce(per.n_changes, 0) AS n_changes,
       coalesce(per.n_roles, 0) AS n_distinct_roles, CAST(coalesce(per.returned, 0) AS INTEGER) AS returned_to_first
FROM t LEFT JOIN per ON t.object_id = per.object_id
"""

TICKET_SCAN = """
SELECT 'tickets' AS table_name, 'closed_before_created' AS "check", count(*) AS violations
FROM tickets WHERE closed_at < created_at
UNION ALL
SELECT 'tickets', 'no_state', count(*) FROM tickets t
WHERE NOT EXISTS (SELECT 1 FROM ticket_states s WHERE lower(s.object_id) = lower(t.object_id))
UNION ALL
SELECT 'ticket_states', 'null_state', count(*) FROM ticket_states WHERE state IS NULL
UNION ALL
SELECT 'journal', 'orphan_journal', count(*) FROM journal j
WHERE NOT EXISTS (SELECT 1 FROM tickets t WHERE lower(t.object_id) = lower(j.object_id))
UNION ALL
SELECT 'journal', 'repeated_rows', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM journal
  GROUP BY lower(id), lower(object_id), created_at, lower(creator), action, solution_params
) x
"""


# --- export pages and snapshot -----------------------------------------------------------

PAGES_CTE = """
p AS (SELECT DISTINCT batch_id, page, fetched_at, range_start, range_end, body FROM api_pages),
p1 AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS ok FROM p),
p2 AS (SELECT *, CASE WHEN json_type(ok) = 'ARRAY' THEN json_array_length(ok) END AS n FROM p1),
lastp AS (SELECT batch_id, max(page) AS last_page, max(fetched_at) AS executed_at FROM p2 GROUP BY batch_id),
badp AS (SELECT batch_id, min(page) AS bad_page FROM p2 WHERE n IS NULL OR n = 0 GROUP BY batch_id),
badr AS (
  SELECT p2.batch_id, CASE WHEN p2.n IS NULL THEN 'failed' ELSE 'empty' END AS why
  FROM p2 JOIN badp ON p2.batch_id = badp.batch_id AND p2.page = badp.bad_page
),
gap AS (
  SELECT l.batch_id, min(g.k) AS missing_page
  FROM lastp l, range(0, l.last_page) AS g(k)
  WHERE NOT EXISTS (SELECT 1 FROM p2 WHERE p2.batch_id = l.batch_id AND p2.page = g.k)
  GROUP BY l.batch_id
),
stops AS (
  SELECT l.batch_id, l.executed_at,
    CASE WHEN gap.missing_page IS NULL THEN badp.bad_page WHEN badp.bad_page IS NULL THEN gap.missing_page
         ELSE least(gap.missing_page, badp.bad_page) END AS stop_page,
    CASE WHEN gap.missing_page IS NOT NULL AND (badp.bad_page IS NULL OR gap.missing_page < badp.bad_page) THEN 'missing'
         ELSE badr.why END AS stop_reason
  FROM lastp l LEFT JOIN badp ON l.batch_id = badp.batch_id LEFT JOIN badr ON l.batch_id = badr.batch_id
       LEFT JOIN gap ON l.batch_id = gap.batch_id
),
kept AS (
  SELECT p2.*, stops.stop_page FROM p2 JOIN stops ON p2.batch_id = stops.batch_id
  WHERE stops.stop_page IS NULL OR p2.page < stops.stop_page
),
recs AS (
  SELECT batch_id, page, CAST(i - 1 AS INTEGER) AS pos, e AS record
  FROM (SELECT batch_id, page, unnest(json_extract(ok, '$[*]')) AS e,
               generate_subscripts(json_extract(ok, '$[*]'), 1) AS i FROM kept WHERE n > 0)
),
objs AS (SELECT * FROM recs WHERE json_type(record) = 'OBJECT')"""


def _ts(field: str) -> str:
    return f"TRY_CAST(json_extract_string(record, '{field}') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'"


def _whole(field: str) -> str:
    d = f"TRY_CAST(json_extract_string(record, '{field}') AS DECIMAL(38, 9))"
    return f"CASE WHEN {d} = floor({d}) THEN CAST({d} AS BIGINT) END"


TYPED_CTE = f"""{PAGES_CTE},
typed AS (
  SELECT o.batch_id, lower(json_extract_string(record, 'Id')) AS Id,
         json_extract_string(record, 'TicketNumber') AS TicketNumber,
         json_extract_string(record, 'State') AS State,
         {_whole("State_Value")} AS State_Value,
         {_ts("LastChangeDate")} AS LastChangeDate,
         {_ts("ClosedDate")} AS ClosedDate,
         {_ts("CreatedDate")} AS CreatedDate,
         TRY_CAST(json_extract_string(record, 'SolutionTimeEscalated') AS BOOLEAN) AS SolutionTimeEscalated,
         TRY_CAST(json_extract_string(record, 'ReactionTimeEscalated') AS BOOLEAN) AS ReactionTimeEscalated,
         json_extract_string(record, 'RecipientRole') AS RecipientRole,
         lower(json_extract_string(record, 'Category')) AS Category,
         lower(json_extract_string(record, 'Initiator')) AS Initiator,
         lower(json_extract_string(record, 'Sys-ObjectId')) AS ObjectId,
         st.executed_at AS RefreshTimestampUTC
  FROM objs o JOIN stops st ON o.batch_id = st.batch_id
),
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastChangeDate DESC NULLS LAST,
                                 RefreshTimestampUTC DESC) AS rn
    FROM typed WHERE Id IS NOT NULL) x
  WHERE rn = 1
)"""

CATEGORY_ROUTING = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {ROLE_EVENTS_CTE}, {TYPED_CTE.strip()},
c AS (
  SELECT Id, ObjectId, Category AS category, lower(RecipientRole) AS final_role FROM snap
  WHERE ClosedDate IS NOT NULL AND Category IS NOT NULL AND RecipientRole IS NOT NULL
),
per AS (
  SELECT c.Id, category, final_role, coalesce(bool_or(role_id <> final_role), false) AS detoured,
         date_diff('microsecond', min(valid_from), min(valid_from) FILTER (role_id = final_role)) / 3600000000.0 AS lost
  FROM c LEFT JOIN (SELECT * FROM ra WHERE role_id IS NOT NULL) r ON r.object_id = c.ObjectId
  GROUP BY 1, 2, 3
)
SELECT category, final_role, count(*) AS n_tickets, count(*) / sum(count(*)) OVER (PARTITION BY category) AS share,
       count(*) FILTER (detoured) AS n_detoured, avg(lost) FILTER (detoured) AS hours_lost
FROM per GROUP BY 1, 2
"""

REPEAT_CONTACTS = f"""
WITH {TYPED_CTE.strip()},
marked AS (
  SELECT a.Category AS category, CAST(date_trunc('month', a.ClosedDate) AS DATE) AS month,
         EXISTS (SELECT 1 FROM snap b WHERE b.Initiator = a.Initiator AND b.Category = a.Category AND b.Id <> a.Id
                 AND b.CreatedDate > a.ClosedDate AND b.CreatedDate <= a.ClosedDate + INTERVAL 168 HOUR) AS repeated
  FROM snap a WHERE a.ClosedDate IS NOT NULL AND a.Initiator IS NOT NULL AND a.Category IS NOT NULL
)
SELECT category, month, count(*) AS n_closed, count(*) FILTER (repeated) AS n_repeated,
       count(*) FILTER (repeated) / count(*) AS repeat_rate
FROM marked GROUP BY 1, 2
"""

PAGE_RECORDS = f"""
WITH {PAGES_CTE}
SELECT batch_id, page, CAST(i - 1 AS INTEGER) AS pos, e AS record
FROM (SELECT batch_id, page, unnest(json_extract(ok, '$[*]')) AS e,
             generate_subscripts(json_extract(ok, '$[*]'), 1) AS i FROM p2 WHERE n > 0)
"""

PAGE_CUTOFF = f"""
WITH {PAGES_CTE}
SELECT batch_id, page, fetched_at, range_start, range_end, body, stop_page FROM kept
"""

LOAD_AUDIT = f"""
WITH {PAGES_CTE},
per AS (SELECT batch_id, count(*) AS pages_fetched FROM kept WHERE n > 0 GROUP BY batch_id),
nrec AS (SELECT batch_id, count(*) AS rows_fetched FROM objs GROUP BY batch_id)
SELECT s.batch_id, coalesce(per.pages_fetched, 0) AS pages_fetched, coalesce(nrec.rows_fetched, 0) AS rows_fetched,
       s.executed_at, coalesce(s.stop_reason IN ('failed', 'missing'), false) AS truncated
FROM stops s LEFT JOIN per ON s.batch_id = per.batch_id LEFT JOIN nrec ON s.batch_id = nrec.batch_id
"""

RECORD_FIELDS = f"""
WITH {PAGES_CTE},
k AS (
  SELECT batch_id, page, pos, unnest(json_keys(record)) AS field, generate_subscripts(json_keys(record), 1) AS kpos
  FROM objs
),
f AS (
  SELECT field, batch_id, page, pos, kpos,
         row_number() OVER (PARTITION BY field ORDER BY batch_id, page, pos, kpos) AS rn
  FROM k
)
SELECT field, CAST(row_number() OVER (ORDER BY batch_id, page, pos, kpos) AS INTEGER) AS rank FROM f WHERE rn = 1
"""

REFRESH_MERGE = f"""
WITH {TYPED_CTE}
SELECT Id, TicketNumber, State, State_Value, LastChangeDate, ClosedDate, CreatedDate, RefreshTimestampUTC FROM snap
"""

REFRESH_WINDOW = f"""
WITH {TYPED_CTE}
SELECT Id, LastChangeDate, ClosedDate FROM snap
WHERE ClosedDate IS NULL
   OR (LastChangeDate >= TIMESTAMP '2024-08-01 00:00:00' AND LastChangeDate < TIMESTAMP '2024-09-01 00:00:00')
"""

ACTIVITY_ESCALATION_SHARE = f"""
WITH {TYPED_CTE}
SELECT lower(RecipientRole) AS recipient_role, count(*) AS n_tickets,
       count(CASE WHEN SolutionTimeEscalated THEN 1 END) AS n_solution_escalated,
       count(CASE WHEN ReactionTimeEscalated THEN 1 END) AS n_reaction_escalated,
       count(CASE WHEN SolutionTimeEscalated THEN 1 END) / count(*) AS solution_share,
       count(CASE WHEN ReactionTimeEscalated THEN 1 END) / count(*) AS reaction_share
FROM snap GROUP BY 1
"""

ACTIVITY_HISTORY = f"""
WITH {TYPED_CTE},
v AS (
  SELECT Id, LastChangeDate, State_Value, ClosedDate,
         row_number() OVER (PARTITION BY Id, LastChangeDate
                            ORDER BY RefreshTimestampUTC DESC, State_Value DESC NULLS LAST, ClosedDate DESC NULLS LAST) AS rn
  FROM typed WHERE Id IS NOT NULL AND LastChangeDate IS NOT NULL
)
SELECT Id, LastChangeDate AS valid_from, lead(LastChangeDate) OVER (PARTITION BY Id ORDER BY LastChangeDate) AS valid_to,
       State_Value, ClosedDate,
       lead(LastChangeDate) OVER (PARTITION BY Id ORDER BY LastChangeDate) IS NULL AS is_current
FROM v WHERE rn = 1
"""

REFRESH_REPLAY = f"""
WITH {TYPED_CTE},
ord AS (SELECT batch_id, CAST(row_number() OVER (ORDER BY executed_at, batch_id) AS INTEGER) AS seq FROM stops),
nrec AS (SELECT batch_id, count(*) AS n FROM typed GROUP BY batch_id),
per AS (
  SELECT t.Id, t.batch_id, o.seq, max(t.LastChangeDate) AS lcd
  FROM typed t JOIN ord o ON t.batch_id = o.batch_id WHERE t.Id IS NOT NULL GROUP BY 1, 2, 3
),
marked AS (
  SELECT batch_id,
    count(*) OVER (PARTITION BY Id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
    max(lcd) OVER (PARTITION BY Id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_lcd,
    lcd
  FROM per
),
c AS (
  SELECT batch_id, count(*) AS ids,
         count(CASE WHEN prior = 0 THEN 1 END) AS ins,
         count(CASE WHEN prior > 0 AND (prior_lcd IS NULL OR lcd >= prior_lcd) THEN 1 END) AS upd
  FROM marked GROUP BY batch_id
)
SELECT o.batch_id, o.seq, coalesce(nrec.n, 0) AS n_records, coalesce(c.ins, 0) AS n_inserted,
       coalesce(c.upd, 0) AS n_updated, coalesce(c.ids, 0) - coalesce(c.ins, 0) - coalesce(c.upd, 0) AS n_unchanged,
       sum(coalesce(c.ins, 0)) OVER (ORDER BY o.seq) AS snapshot_size
FROM ord o LEFT JOIN nrec ON o.batch_id = nrec.batch_id LEFT JOIN c ON o.batch_id = c.batch_id
"""

EXPORT_RECONCILIATION = f"""
WITH {TYPED_CTE}, {TICKETS_CTE},
j AS (
  SELECT snap.Id, snap.ClosedDate, snap.State_Value, t.id AS tid, t.closed_at, st.state
  FROM snap LEFT JOIN t ON snap.Id = t.id LEFT JOIN st ON t.object_id = st.object_id
),
r AS (
  SELECT Id,
    CASE WHEN tid IS NULL THEN 'missing_in_tickets'
         WHEN (ClosedDate IS NULL) <> (closed_at IS NULL) THEN 'closed_mismatch'
         WHEN ClosedDate IS NOT NULL AND abs(epoch_us(ClosedDate) - epoch_us(closed_at)) > 1000000 THEN 'close_time_mismatch'
         WHEN coalesce(State_Value = 204, false) <> coalesce(state = 204, false) THEN 'state_mismatch' END AS problem
  FROM j
)
SELECT Id, problem FROM r WHERE problem IS NOT NULL
"""

BUSIEST_TICKETS_APPROX = """
SELECT lower(object_id) AS object_id, count(*) AS approx_count FROM journal
GROUP BY 1 HAVING count(*) > 0.001 * (SELECT count(*) FROM journal)
"""


JOURNAL_PAYLOAD_QUARANTINE = f"""
WITH q0 AS (
  SELECT lower(id) AS id, any_value(lower(object_id)) AS object_id, any_value(action) AS action,
         any_value(solution_params) AS p
  FROM journal WHERE action IN (1, 19, 3, 30, 74, 2) GROUP BY lower(id)
),
q1 AS (
  SELECT *,
    p IS NOT NULL AND regexp_matches(p, '^\\s*(<\\?xml[^>]*\\?>)?\\s*<parameters[\\s/>]')
      AND (regexp_matches(p, '</parameters>\\s*$') OR regexp_matches(p, '^\\s*(<\\?xml[^>]*\\?>)?\\s*<parameters\\s*/>\\s*$'))
      AS well_formed,
    regexp_extract_all(coalesce(p, ''), '<fragmentId>([^<]*)</fragmentId>', 1) AS frags,
    action IN (1, 19, 3, 2, 30) AS needs_first, action IN (74, 30) AS needs_second
  FROM q0
),
q2 AS (
  SELECT id, object_id, action,
    CASE WHEN p IS NULL OR trim(p) = '' THEN 'null_payload'
         WHEN NOT well_formed THEN 'malformed'
         WHEN (needs_first AND frags[1] IS NULL) OR (needs_second AND frags[2] IS NULL) THEN 'missing_target'
         WHEN (needs_first AND NOT regexp_matches(trim(frags[1]), {_GUID}))
           OR (needs_second AND NOT regexp_matches(trim(frags[2]), {_GUID})) THEN 'not_guid' END AS reason
  FROM q1
)
SELECT id, object_id, action, reason FROM q2 WHERE reason IS NOT NULL
"""


OPEN_TICKET_AGING = f"""
WITH {TICKETS_CTE}, {PROFILES_CTE}, {_local_times(_AS_OF, "t.closed_at IS NULL")},
per AS (
  SELECT id, CAST(coalesce(sum(minutes), 0) / 60.0 AS DECIMAL(10, 2)) AS h, count(minutes) AS d FROM mins GROUP BY id
)
SELECT per.id, t.sla_id, t.priority, per.h AS working_hours_open, per.d AS working_days_open,
       CASE WHEN per.h < 8 THEN 'under 1 day' WHEN per.h < 40 THEN '1-5 days'
            WHEN per.h < 160 THEN '1-4 weeks' ELSE 'over 4 weeks' END AS age_band
FROM per JOIN t ON per.id = t.id
"""

AGENT_HANDLE_TIME = f"""
WITH {JOURNAL_FRAGMENTS_CTE},
tk AS (
  SELECT lower(object_id) AS object_id, lower(sla_id) AS sla_id, priority,
         (as_ticket IS NOT NULL OR as_incident IS NOT NULL OR as_service_request IS NOT NULL)
         AND sla_id IS NOT NULL AS reportable
  FROM tickets
),
acc AS (
  SELECT DISTINCT jf.object_id, jf.created_at AS at_, jf.creator AS user_id
  FROM jf JOIN tk ON jf.object_id = tk.object_id
  WHERE jf.action = 7 AND jf.creator IS NOT NULL AND jf.created_at >= {_LOOKBACK} AND tk.reportable
),
ends AS (SELECT object_id, created_at AS end_at FROM jf WHERE action IN (2, 3, 30, 74, 8, 84)),
handled AS (
  SELECT acc.*, (SELECT min(end_at) FROM ends WHERE ends.object_id = acc.object_id AND ends.end_at >= acc.at_) AS end_at
  FROM acc
),
t AS (
  SELECT h.object_id || '|' || CAST(h.at_ AS VARCHAR) || '|' || h.user_id AS id, h.at_ AS created_at,
         h.end_at AS closed_at, tk.sla_id, tk.priority
  FROM handled h JOIN tk ON h.object_id = tk.object_id WHERE h.end_at IS NOT NULL
), {PROFILES_CTE}, {_local_times("t.closed_at", "t.closed_at IS NOT NULL")},
per AS (SELECT id, coalesce(sum(minutes), 0) AS m FROM mins GROUP BY id)
SELECT h.user_id, CAST(date_trunc('month', h.at_) AS DATE) AS month, count(*) AS n_accepts, count(per.m) AS n_handled,
       CAST(coalesce(sum(per.m), 0) / 60.0 AS DECIMAL(10, 2)) AS handle_hours,
       CASE WHEN count(per.m) > 0 THEN sum(per.m) / (count(per.m) * 60.0) END AS avg_handle_hours
FROM handled h LEFT JOIN per ON h.object_id || '|' || CAST(h.at_ AS VARCHAR) || '|' || h.user_id = per.id
GROUP BY 1, 2
"""


CALENDAR_INSTALL = """
SELECT CAST(date_diff('day', DATE '2010-01-01', CAST(g.d AS DATE)) AS INTEGER) AS day_index, CAST(g.d AS DATE) AS date,
       CAST(isodow(CAST(g.d AS DATE)) AS INTEGER) AS weekday
FROM generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2099-12-31', INTERVAL 1 DAY) AS g(d)
"""

# The streams end with the same rows as the batch queries over the whole landed data.
JOURNAL_INGEST_STREAM = """
SELECT lower(id) AS id, any_value(lower(object_id)) AS object_id, any_value(created_at) AS created_at,
       any_value(lower(creator)) AS creator, any_value(action) AS action, any_value(solution_params) AS solution_params
FROM journal GROUP BY lower(id)
"""

CURRENT_ROLE_STREAM = f"""
WITH {JOURNAL_FRAGMENTS_CTE}, {ROLE_EVENTS_CTE},
r AS (
  SELECT object_id, role_id, valid_from,
         row_number() OVER (PARTITION BY object_id ORDER BY valid_from DESC, role_id DESC) AS rn
  FROM ra WHERE role_id IS NOT NULL
)
SELECT object_id, role_id, valid_from AS since FROM r WHERE rn = 1
"""

SINGLE_CONTACT_STREAM = SINGLE_CONTACT_RESOLUTION

ACTIVE_AGENTS_STREAM = ACTIVE_AGENTS_TIMELINE

REFRESH_STREAM = f"""
WITH {TYPED_CTE}
SELECT Id, LastChangeDate, ClosedDate, CreatedDate, State_Value, RefreshTimestampUTC FROM snap
"""

_TYPE_PATTERNS = {
    **dict.fromkeys(
        ("LastChangeDate", "ClosedDate", "CreatedDate", "EscalatedDate", "SolutionPoint"),
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)",
    ),
    **dict.fromkeys(("SolutionTimeEscalated", "ReactionTimeEscalated"), "(?i:true|false)"),
    **dict.fromkeys(("State_Value", "Sys-EntityState"), r"-?\d{1,18}"),
}

EXPORT_LOST_VALUES = f"WITH {PAGES_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT batch_id, page, pos, '{field}' AS field, json_extract_string(record, '$."{field}"') AS value FROM objs
WHERE json_extract_string(record, '$."{field}"') IS NOT NULL
  AND NOT regexp_full_match(json_extract_string(record, '$."{field}"'), '{pattern}')"""
    for field, pattern in _TYPE_PATTERNS.items()
)

# Every instant at which a window starts or ends begins a piece of time that is covered as a whole or not at all;
# neighbouring uncovered pieces are joined.
REFRESH_GAPS = f"""
WITH audit AS ({LOAD_AUDIT}),
w AS (
  SELECT p.batch_id, min(range_start) AS s, least(max(range_end), min(fetched_at)) AS e
  FROM api_pages p GROUP BY p.batch_id HAVING s < e
),
runs AS (SELECT w.s, w.e, a.truncated FROM w JOIN audit a ON w.batch_id = a.batch_id),
cuts AS (SELECT s AS x FROM runs UNION SELECT e FROM runs),
pieces AS (SELECT x AS s, lead(x) OVER (ORDER BY x) AS e FROM cuts),
free AS (
  SELECT * FROM pieces p
  WHERE e IS NOT NULL AND NOT EXISTS (SELECT 1 FROM runs r WHERE NOT r.truncated AND r.s < p.e AND r.e > p.s)
),
marked AS (SELECT *, CASE WHEN lag(e) OVER (ORDER BY s) = s THEN 0 ELSE 1 END AS is_new FROM free),
numbered AS (SELECT *, sum(is_new) OVER (ORDER BY s) AS k FROM marked),
gaps AS (SELECT min(s) AS gap_start, max(e) AS gap_end FROM numbered GROUP BY k)
SELECT gap_start, gap_end,
       (SELECT count(*) FROM runs r WHERE r.truncated AND r.s < gap_end AND r.e > gap_start) AS n_failed_runs
FROM gaps
"""

VANISHED_TICKETS = f"""
WITH audit AS ({LOAD_AUDIT}), snapshot AS ({REFRESH_MERGE}), {PAGES_CTE},
seen AS (
  SELECT lower(json_extract_string(record, 'Id')) AS Id, max(a.executed_at) AS last_seen_at
  FROM objs o JOIN audit a ON o.batch_id = a.batch_id GROUP BY 1
)
SELECT seen.Id, last_seen_at, min(a.executed_at) AS missing_since, count(*) AS n_runs_missed
FROM seen JOIN snapshot ON seen.Id = snapshot.Id JOIN audit a ON NOT a.truncated AND a.executed_at > last_seen_at
WHERE snapshot.ClosedDate IS NULL GROUP BY ALL
"""

# The number held changes only at starts and month starts, so it is counted at each of them.
AGENT_PARALLEL_LOAD = f"""
WITH {TICKETS_CTE},
e AS (
  SELECT lower(object_id) AS object_id, created_at AS "at", max(CASE WHEN action = 7 THEN lower(creator) END) AS user_id,
         bool_or(action <> 7) AS given_up
  FROM journal WHERE created_at < {_AS_OF} AND action IN (7, 2, 3, 30, 84, 8) GROUP BY 1, 2
),
n AS (SELECT *, lead("at") OVER (PARTITION BY object_id ORDER BY "at") AS next_at FROM e),
h AS (
  SELECT t.id, n.user_id, n."at" AS s, least(coalesce(next_at, {_AS_OF}), coalesce(closed_at, {_AS_OF}), {_AS_OF}) AS e
  FROM n JOIN t ON n.object_id = t.object_id WHERE NOT given_up AND user_id IS NOT NULL
),
m AS (
  SELECT h.*, g.d AS month_start, greatest(s, g.d) AS ms, least(e, g.d + INTERVAL 1 MONTH) AS me
  FROM h JOIN range(TIMESTAMP '2010-01-01', TIMESTAMP '2030-01-01', INTERVAL 1 MONTH) g(d)
       ON s < g.d + INTERVAL 1 MONTH AND e > g.d
  WHERE s < e
),
c AS (
  SELECT user_id, month_start, ms AS "at",
         (SELECT count(*) FROM m o WHERE o.user_id = m.user_id AND o.month_start = m.month_start AND o.ms <= m.ms AND o.me > m.ms) AS held
  FROM m
),
peak AS (SELECT *, row_number() OVER (PARTITION BY user_id, month_start ORDER BY held DESC, "at") AS k FROM c),
hours AS (SELECT user_id, month_start, sum(date_diff('microsecond', ms, me)) / 3600000000.0 AS ticket_hours FROM m GROUP BY 1, 2)
SELECT p.user_id, CAST(p.month_start AS DATE) AS month, p.held AS peak_tickets, p."at" AS peak_at, h.ticket_hours
FROM peak p JOIN hours h ON p.user_id = h.user_id AND p.month_start = h.month_start WHERE k = 1
"""

OPEN_SHARE_BY_AGE = f"""
WITH {TICKETS_CTE},
a AS (
  SELECT sla_id, priority, coalesce(closed_at <= {_AS_OF}, false) AS closed,
         CAST(floor(date_diff('microsecond', created_at, CASE WHEN closed_at <= {_AS_OF} THEN closed_at ELSE {_AS_OF} END) / 86400000000.0) AS INTEGER) AS day
  FROM t WHERE created_at >= {_LOOKBACK} AND created_at < {_AS_OF} AND (closed_at IS NULL OR closed_at >= created_at)
),
d AS (SELECT DISTINCT sla_id, priority, day FROM a WHERE closed),
r AS (
  SELECT d.sla_id, d.priority, d.day, count(*) AS n_at_risk, count(*) FILTER (a.closed AND a.day = d.day) AS n_closed
  FROM d JOIN a ON a.sla_id IS NOT DISTINCT FROM d.sla_id AND a.priority IS NOT DISTINCT FROM d.priority AND a.day >= d.day
  GROUP BY ALL
)
SELECT *, product(1 - n_closed / n_at_risk) OVER (PARTITION BY sla_id, priority ORDER BY day) AS share_open FROM r
"""

ARCHIVE_OLD_TICKETS = f"""
WITH {TICKETS_CTE},
j AS (SELECT lower(object_id) AS object_id, created_at FROM journal)
SELECT id, object_id, closed_at, (SELECT count(*) FROM j WHERE j.object_id = t.object_id) AS n_journal_rows
FROM t
WHERE object_id NOT IN (SELECT object_id FROM j WHERE created_at >= {_LOOKBACK})
  AND object_id NOT IN (SELECT object_id FROM t WHERE created_at >= {_LOOKBACK} OR closed_at IS NULL OR closed_at >= {_LOOKBACK})
"""


BY_NAME: dict[str, str] = {
    "journal_targets": JOURNAL_TARGETS,
    "role_assignments": ROLE_ASSIGNMENTS,
    "ticket_participants": TICKET_PARTICIPANTS,
    "participant_counts": PARTICIPANT_COUNTS,
    "single_contact_resolution": SINGLE_CONTACT_RESOLUTION,
    "first_level_resolution": FIRST_LEVEL_RESOLUTION,
    "relevant_roles": RELEVANT_ROLES,
    "ranked_roles": RANKED_ROLES,
    "ticket_role_stats": TICKET_ROLE_STATS,
    "default_roles": DEFAULT_ROLES,
    "first_level_roles": FIRST_LEVEL_ROLES,
    "role_history": ROLE_HISTORY,
    "padded_roles": PADDED_ROLES,
    "agent_interactions": AGENT_INTERACTIONS,
    "active_agents": ACTIVE_AGENTS,
    "active_agents_timeline": ACTIVE_AGENTS_TIMELINE,
    "role_as_of": ROLE_AS_OF,
    "recent_tickets": RECENT_TICKETS,
    "reportable_tickets": REPORTABLE_TICKETS,
    "ticket_status": TICKET_STATUS,
    "sla_profiles": SLA_PROFILES,
    "working_hours": WORKING_HOURS,
    "journal_dedup": JOURNAL_DEDUP,
    "local_ticket_times": LOCAL_TICKET_TIMES,
    "ticket_days": TICKET_DAYS,
    "scheduled_days": SCHEDULED_DAYS,
    "daily_working_span": DAILY_WORKING_SPAN,
    "ticket_turnaround": TICKET_TURNAROUND,
    "first_response_hours": FIRST_RESPONSE_HOURS,
    "category_routing": CATEGORY_ROUTING,
    "repeat_contacts": REPEAT_CONTACTS,
    "solution_due": SOLUTION_DUE,
    "sla_breach_rate": SLA_BREACH_RATE,
    "turnaround_by_sla_priority": TURNAROUND_BY_SLA_PRIORITY,
    "turnaround_unmatched": TURNAROUND_UNMATCHED,
    "calendar_series": CALENDAR_SERIES,
    "open_backlog_daily": OPEN_BACKLOG_DAILY,
    "role_backlog_daily": ROLE_BACKLOG_DAILY,
    "resolution_rates": RESOLUTION_RATES,
    "fls_rates_by_role": FLS_RATES_BY_ROLE,
    "escalation_details": ESCALATION_DETAILS,
    "single_contact_rate_by_month": SINGLE_CONTACT_RATE_BY_MONTH,
    "single_contact_rate_by_channel": SINGLE_CONTACT_RATE_BY_CHANNEL,
    "escalation_paths": ESCALATION_PATHS,
    "ticket_report_mart": TICKET_REPORT_MART,
    "agent_weekly_workload": AGENT_WEEKLY_WORKLOAD,
    "interactions_per_ticket": INTERACTIONS_PER_TICKET,
    "top_agents_by_month": TOP_AGENTS_BY_MONTH,
    "distinct_agents_daily": DISTINCT_AGENTS_DAILY,
    "role_activity_monthly": ROLE_ACTIVITY_MONTHLY,
    "ticket_type_mix_monthly": TICKET_TYPE_MIX_MONTHLY,
    "reopened_tickets": REOPENED_TICKETS,
    "ticket_lifecycle": TICKET_LIFECYCLE,
    "role_handoffs": ROLE_HANDOFFS,
    "role_dwell_hours": ROLE_DWELL_HOURS,
    "reassignment_counts": REASSIGNMENT_COUNTS,
    "ticket_scan": TICKET_SCAN,
    "page_records": PAGE_RECORDS,
    "page_cutoff": PAGE_CUTOFF,
    "load_audit": LOAD_AUDIT,
    "record_fields": RECORD_FIELDS,
    "refresh_merge": REFRESH_MERGE,
    "refresh_window": REFRESH_WINDOW,
    "activity_escalation_share": ACTIVITY_ESCALATION_SHARE,
    "activity_history": ACTIVITY_HISTORY,
    "refresh_replay": REFRESH_REPLAY,
    "export_reconciliation": EXPORT_RECONCILIATION,
    "busiest_tickets_approx": BUSIEST_TICKETS_APPROX,
    "journal_payload_quarantine": JOURNAL_PAYLOAD_QUARANTINE,
    "open_ticket_aging": OPEN_TICKET_AGING,
    "agent_handle_time": AGENT_HANDLE_TIME,
    "calendar_install": CALENDAR_INSTALL,
    "export_lost_values": EXPORT_LOST_VALUES,
    "refresh_gaps": REFRESH_GAPS,
    "vanished_tickets": VANISHED_TICKETS,
    "agent_parallel_load": AGENT_PARALLEL_LOAD,
    "open_share_by_age": OPEN_SHARE_BY_AGE,
    "archive_old_tickets": ARCHIVE_OLD_TICKETS,
    "journal_ingest_stream": JOURNAL_INGEST_STREAM,
    "current_role_stream": CURRENT_ROLE_STREAM,
    "single_contact_stream": SINGLE_CONTACT_STREAM,
    "active_agents_stream": ACTIVE_AGENTS_STREAM,
    "refresh_stream": REFRESH_STREAM,
}
