"""Straightforward DuckDB SQL reference implementations of `tallystar.queries.reports`."""

from tallystar.queries.exports_sql import WITH_CURRENT

WITH_DATED_HOURS = f"""{WITH_CURRENT},
dated AS (
    SELECT *, make_date(date_year, date_month, date_day) AS day,
           date_trunc('week', day)::DATE AS week_start
    FROM hours_view WHERE date_year IS NOT NULL
)"""

_STORY_MINUTES = """
story_minutes AS (
    SELECT s.id, coalesce(sum(b.minutesspent), 0)::BIGINT AS minutes
    FROM stories s LEFT JOIN (
        SELECT if(h.task_id IS NULL, h.story_id, t.story_id) AS story_id, h.minutesspent
        FROM hourentries h LEFT JOIN tasks t ON t.id = h.task_id
    ) b ON b.story_id = s.id
    GROUP BY s.id
)"""

_STORY_ANCESTORS_CTE = """
walk(story_id, ancestor_id, next_id, distance, seen) AS (
    SELECT id, id, parent_id, 0, [id] FROM stories
    UNION ALL
    SELECT w.story_id, s.id, s.parent_id, w.distance + 1, list_append(w.seen, s.id)
    FROM walk w JOIN stories s ON s.id = w.next_id WHERE NOT list_contains(w.seen, s.id)
)"""

PROJECT_SPRINT_MONTH_HOURS = f"""{WITH_CURRENT}
SELECT project_id, project_name, sprint_id, sprint_name, date_year, date_month,
       sum(effort_spent_minutes)::BIGINT AS spent_minutes,
       (round(sum(effort_spent_minutes) / 6) / 10)::DECIMAL(12, 1) AS spent_hours,
       sum(if(story_id < 0 OR task_id < 0, effort_spent_minutes, 0))::BIGINT AS unplanned_minutes,
       count(DISTINCT task_id) AS task_count, count(DISTINCT user_full_name) AS user_count
FROM hours_view GROUP BY ALL
"""

BACKLOG_HOURS_ROLLUP = """
WITH housed AS (
    SELECT h.id, coalesce(a.id, b.id, c.id, d.id) AS home, coalesce(h.minutesspent, 0) AS minutes,
           h.task_id IS NULL AND h.story_id IS NULL AS direct
    FROM hourentries h
    LEFT JOIN tasks t ON t.id = h.task_id
    LEFT JOIN stories s ON s.id = if(h.task_id IS NULL, h.story_id, t.story_id)
    LEFT JOIN backlogs a ON a.id = s.iteration_id
    LEFT JOIN backlogs b ON b.id = s.backlog_id
    LEFT JOIN backlogs c ON c.id = t.iteration_id
    LEFT JOIN backlogs d ON d.id = h.backlog_id
),
under AS (
    SELECT id AS top, id AS home FROM backlogs
    UNION SELECT parent_id, id FROM backlogs
    UNION SELECT p.parent_id, b.id FROM backlogs b JOIN backlogs p ON p.id = b.parent_id
)
SELECT b.id AS backlog_id, b.backlogtype, b.name,
       coalesce(sum(minutes) FILTER (h.home = b.id), 0)::BIGINT AS own_minutes,
       coalesce(sum(minutes) FILTER (h.home = b.id AND direct), 0)::BIGINT AS direct_minutes,
       coalesce(sum(minutes), 0)::BIGINT AS total_minutes
FROM backlogs b JOIN under u ON u.top = b.id LEFT JOIN housed h ON h.home = u.home GROUP BY ALL
"""

STORY_ESTIMATE_VS_ACTUAL = f"""
WITH {_STORY_MINUTES},
summed AS (
    SELECT s.id AS story_id, count(t.id) AS task_count,
           sum(coalesce(t.originalestimate, 0))::BIGINT AS estimate_minutes,
           sum(coalesce(t.effortleft, t.originalestimate, 0))::BIGINT AS left_minutes,
           s.minutes AS spent_minutes
    FROM story_minutes s LEFT JOIN tasks t ON t.story_id = s.id GROUP BY ALL
)
SELECT *, spent_minutes + left_minutes - estimate_minutes AS overrun_minutes,
       if(estimate_minutes > 0, spent_minutes / estimate_minutes, NULL) AS spent_ratio
FROM summed
"""

LABEL_HOURS = f"""
WITH {_STORY_MINUTES},
tagged AS (
    SELECT s.minutes, l.tag, count(*) OVER (PARTITION BY s.id) AS tags
    FROM story_minutes s LEFT JOIN (
        SELECT DISTINCT story_id, lower(trim(displayname, ' ')) AS tag FROM story_labels
    ) l ON l.story_id = s.id AND l.tag <> ''
)
SELECT tag, count(*) AS story_count, sum(minutes)::BIGINT AS full_minutes,
       sum(minutes / tags) AS shared_minutes
FROM tagged GROUP BY tag
"""

TOP_CONTRIBUTORS = f"""{WITH_DATED_HOURS},
summed AS (
    SELECT project_id, date_year, quarter(day)::INT AS date_quarter, user_full_name,
           sum(effort_spent_minutes)::BIGINT AS spent_minutes
    FROM dated WHERE user_full_name IS NOT NULL GROUP BY ALL HAVING spent_minutes > 0
)
SELECT project_id, date_year, date_quarter,
       (row_number() OVER (period ORDER BY spent_minutes DESC, user_full_name))::INT AS place,
       user_full_name, spent_minutes, spent_minutes / sum(spent_minutes) OVER period AS time_share
FROM summed WINDOW period AS (PARTITION BY project_id, date_year, date_quarter) QUALIFY place <= 3
"""

PROJECT_STATUS = f"""{WITH_CURRENT}
SELECT *, if(total_points > 0, done_points / total_points, NULL) AS done_share FROM (
    SELECT project_id, project_name, count(*) AS story_count,
           count(*) FILTER (story_state = 'Done') AS done_count,
           count(*) FILTER (story_state = 'Blocked') AS blocked_count,
           count(*) FILTER (NOT story_points_present) AS unestimated_count,
           count(*) FILTER (sprint_id < 0) AS unplanned_count,
           sum(story_points)::BIGINT AS total_points,
           sum(if(story_state = 'Done', story_points, 0))::BIGINT AS done_points,
           sum(story_value)::BIGINT AS total_value,
           sum(if(story_state = 'Done', story_value, 0))::BIGINT AS done_value
    FROM di_story WHERE story_id > 0 GROUP BY ALL
)
"""

STORY_CYCLE_TIME = f"""{WITH_DATED_HOURS},
took AS (
    SELECT project_id, story_id, (max(day) - min(day) + 1)::INT AS days
    FROM dated WHERE story_state = 'Done' AND effort_spent_minutes > 0 GROUP BY ALL
)
SELECT project_id, count(*) AS story_count, avg(days) AS mean_days,
       list(days ORDER BY days)[(50 * count(*) + 99) // 100] AS p50_days,
       list(days ORDER BY days)[(85 * count(*) + 99) // 100] AS p85_days, max(days) AS max_days
FROM took GROUP BY project_id
"""

WEEKLY_WORK_IN_PROGRESS = f"""{WITH_DATED_HOURS},
span AS (
    SELECT project_id, story_id, min(week_start) AS first_week, max(week_start) AS last_week,
           list(DISTINCT week_start) AS worked
    FROM dated WHERE effort_spent_minutes > 0 AND story_id > 0 GROUP BY ALL
),
open_week AS (
    SELECT *, unnest(generate_series(first_week, last_week, INTERVAL 7 DAYS))::DATE AS week_start
    FROM span
)
SELECT project_id, week_start, count(*) AS open_stories,
       count(*) FILTER (week_start = first_week) AS started,
       count(*) FILTER (week_start = last_week) AS finished,
       count(*) FILTER (NOT list_contains(worked, week_start)) AS idle
FROM open_week GROUP BY ALL
"""

SPRINT_VELOCITY = """
WITH summed AS (
    SELECT i.id AS sprint_id, p.id AS project_id, i.startdate, count(s.id) AS story_count,
           count(s.id) - count(s.storypoints) AS unestimated_count,
           coalesce(sum(s.storypoints), 0)::BIGINT AS planned_points,
           coalesce(sum(s.storypoints) FILTER (s.state = 5), 0)::BIGINT AS done_points
    FROM backlogs i
    JOIN backlogs p ON p.id = i.parent_id AND p.backlogtype = 'Project'
    LEFT JOIN stories s ON s.iteration_id = i.id
    WHERE i.backlogtype = 'Iteration' GROUP BY ALL
)
SELECT sprint_id, project_id, (row_number() OVER in_order)::INT AS sprint_no, story_count,
       unestimated_count, planned_points, done_points,
       avg(done_points) OVER (in_order ROWS 2 PRECEDING) AS velocity
FROM summed WINDOW in_order AS (PARTITION BY project_id ORDER BY startdate NULLS LAST, sprint_id)
"""

SPRINT_BURNDOWN = """
WITH planned AS (
    SELECT t.id, if(s.id IS NULL, t.iteration_id, s.iteration_id) AS sprint_id, t.originalestimate
    FROM tasks t LEFT JOIN stories s ON s.id = t.story_id
),
spent AS (
    SELECT t.sprint_id, h.date::DATE AS day, h.minutesspent
    FROM hourentries h JOIN planned t ON t.id = h.task_id
),
calendar AS (
    SELECT id AS sprint_id,
           unnest(generate_series(startdate::DATE, enddate::DATE, INTERVAL 1 DAY))::DATE
               AS work_day,
           (SELECT coalesce(sum(originalestimate), 0)::BIGINT FROM planned t
            WHERE t.sprint_id = b.id) AS estimate_minutes
    FROM backlogs b WHERE backlogtype = 'Iteration'
)
SELECT c.*, coalesce(sum(s.minutesspent) FILTER (s.day = c.work_day), 0)::BIGINT AS spent_minutes,
       c.estimate_minutes - coalesce(sum(s.minutesspent), 0)::BIGINT AS remaining_minutes
FROM calendar c LEFT JOIN spent s ON s.sprint_id = c.sprint_id AND s.day <= c.work_day
GROUP BY c.sprint_id, c.work_day, c.estimate_minutes
"""

SPRINT_SCOPE_CHANGE = """
WITH earlier AS (
    SELECT s.id, b.id AS sprint_id, coalesce(s.storypoints, 0)::BIGINT AS points FROM stories_prev s
    JOIN backlogs_prev b ON b.id = s.backlog_id AND b.backlogtype = 'Iteration'
),
later AS (
    SELECT s.id, b.id AS sprint_id, coalesce(s.storypoints, 0)::BIGINT AS points FROM stories s
    JOIN backlogs b ON b.id = s.iteration_id AND b.backlogtype = 'Iteration'
)
SELECT sprint_id, coalesce(sum(a.points), 0)::BIGINT AS old_points,
       sum(if(a.points IS NULL, b.points, 0))::BIGINT AS added_points,
       sum(if(b.points IS NULL, a.points, 0))::BIGINT AS removed_points,
       sum(if(b.points IS NULL AND id IN (SELECT id FROM later), a.points, 0))::BIGINT
           AS carried_points,
       coalesce(sum(b.points - a.points), 0)::BIGINT AS reestimated_points,
       coalesce(sum(b.points), 0)::BIGINT AS new_points
FROM earlier a FULL JOIN later b USING (id, sprint_id) GROUP BY sprint_id
"""

_WEEKDAY_SUMS = ", ".join(
    f"sum(if(isodow(day) = {day_number}, effort_spent_minutes, 0))::BIGINT AS {day_name}_minutes"
    for day_number, day_name in enumerate(
        "mon tue wed thu fri sat sun".split(), start=1
    )
)
WEEKLY_TIMESHEET = f"""{WITH_DATED_HOURS}
SELECT user_full_name, project_id, week_start, {_WEEKDAY_SUMS},
       sum(effort_spent_minutes)::BIGINT AS total_minutes,
       (round(sum(effort_spent_minutes) / 6) / 10)::DECIMAL(12, 1) AS total_hours
FROM dated GROUP BY ALL
"""

# For Latin, Greek and Cyrillic names, strip_accents is equivalent to Unicode decomposition
# followed by removing nonspacing marks.
DAILY_MINUTES_FOLDED_NAMES = """
SELECT rtrim(lower(strip_accents(u.fullname)), ' ') AS name_key, h.date::DATE AS work_day,
       first(u.fullname ORDER BY u.id) AS shown_name, count(DISTINCT u.id) AS account_count,
       coalesce(sum(h.minutesspent), 0)::BIGINT AS spent_minutes
FROM hourentries h JOIN tracker_users u ON u.id = h.user_id GROUP BY ALL
"""

TIMED_ENTRIES = """
SELECT *, date + to_minutes(minutesspent) AS ends FROM hourentries
WHERE user_id IS NOT NULL AND date IS NOT NULL AND minutesspent BETWEEN 1 AND 1440
"""

OVERLAPPING_BOOKINGS = f"""
WITH compared AS (
    SELECT *, max({{'ends': ends, 'rank': -id}}) OVER (
        PARTITION BY user_id ORDER BY date, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS longest
    FROM ({TIMED_ENTRIES})
)
SELECT id AS entry_id, user_id, -longest.rank AS earlier_id,
       (epoch_us(least(ends, longest.ends)) - epoch_us(date)) // 1000000 AS overlap_seconds
FROM compared WHERE date < longest.ends
"""

TIMESHEET_GAPS = """
WITH booked AS (
    SELECT DISTINCT user_id, date::DATE AS day FROM hourentries
    WHERE minutesspent > 0 AND isodow(date) <= 5
),
between_days AS (
    SELECT user_id, day, unnest(generate_series(day + 1, next_day - 1, INTERVAL 1 DAY))::DATE AS off
    FROM (SELECT *, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS next_day FROM booked)
)
SELECT b.user_id, u.fullname, min(off) AS first_day, max(off) AS last_day,
       count(*)::INT AS missing_days
FROM between_days b JOIN tracker_users u ON u.id = b.user_id
WHERE isodow(off) <= 5 GROUP BY b.user_id, u.fullname, b.day HAVING count(*) >= 3
"""

_ENTRY_MONTHS = """
SELECT id, {{'user_id': user_id, 'month': date_trunc('month', date)}} AS bucket,
       coalesce(minutesspent, 0) AS minutes
FROM {}
"""
MONTHLY_RESTATEMENT = f"""
WITH earlier AS ({_ENTRY_MONTHS.format("hourentries_prev")}),
     later AS ({_ENTRY_MONTHS.format("hourentries")}),
line AS (
    SELECT a.bucket, a.minutes AS before, 0 AS after,
           CASE WHEN b.id IS NULL THEN 'alone' WHEN b.bucket IS DISTINCT FROM a.bucket THEN 'moved'
                ELSE 'stayed' END AS fate
    FROM earlier a LEFT JOIN later b ON b.id = a.id
    UNION ALL
    SELECT b.bucket, 0, b.minutes,
           CASE WHEN a.id IS NULL THEN 'alone' WHEN b.bucket IS DISTINCT FROM a.bucket THEN 'moved'
                ELSE 'stayed' END
    FROM later b LEFT JOIN earlier a ON b.id = a.id
)
SELECT bucket.user_id AS user_id, year(bucket.month)::INT AS date_year,
       month(bucket.month)::INT AS date_month, sum(before)::BIGINT AS old_minutes,
       sum(if(fate = 'alone', after, 0))::BIGINT AS added,
       sum(if(fate = 'alone', before, 0))::BIGINT AS deleted,
       sum(if(fate = 'moved', after, 0))::BIGINT AS moved_in,
       sum(if(fate = 'moved', before, 0))::BIGINT AS moved_out,
       sum(if(fate = 'stayed', after - before, 0))::BIGINT AS corrected,
       sum(after)::BIGINT AS new_minutes
FROM line GROUP BY ALL
"""

STATE_TRANSITIONS = f"""{WITH_CURRENT},
item AS (
    SELECT kind, run, i.id, coalesce(c.name, 'Unknown') AS state FROM (
        SELECT 'story' AS kind, 1 AS run, id, state FROM stories_prev
        UNION ALL SELECT 'story', 2, id, state FROM stories
        UNION ALL SELECT 'task', 1, id, state FROM tasks_prev
        UNION ALL SELECT 'task', 2, id, state FROM tasks
    ) i LEFT JOIN state_code c ON c.id = i.state
),
move AS (
    SELECT kind, id, max(state) FILTER (run = 1) AS from_state,
           max(state) FILTER (run = 2) AS to_state
    FROM item GROUP BY ALL
)
SELECT kind, from_state, to_state, count(*) AS item_count,
       count(*) / sum(count(*)) OVER (PARTITION BY kind, from_state) AS from_share
FROM move GROUP BY kind, from_state, to_state
"""

STORY_TREE_ROOTS = f"""
WITH RECURSIVE {_STORY_ANCESTORS_CTE},
last_step AS (
    SELECT *, coalesce(list_contains(seen, next_id), false) AS loops
    FROM walk QUALIFY distance = max(distance) OVER (PARTITION BY story_id)
)
SELECT w.story_id,
       CASE WHEN next_id IS NULL THEN 'rooted' WHEN NOT loops THEN 'orphaned'
            WHEN next_id = w.story_id THEN 'in_cycle' ELSE 'below_cycle' END AS status,
       root.id AS root_id, root.name AS root_name, if(loops, NULL, distance) AS depth
FROM last_step w LEFT JOIN stories root ON root.id = if(loops, NULL, w.ancestor_id)
"""

STORY_ANCESTOR_BRIDGE = f"""
WITH RECURSIVE {_STORY_ANCESTORS_CTE}
SELECT story_id, ancestor_id, distance,
       NOT EXISTS (SELECT 1 FROM stories c WHERE c.parent_id = story_id AND c.id <> story_id)
           AS is_leaf
FROM walk
"""

STORY_SUBTREE_EFFORT = f"""
WITH RECURSIVE {_STORY_ANCESTORS_CTE}, {_STORY_MINUTES}
SELECT w.ancestor_id AS story_id, sum(m.minutes) FILTER (w.distance = 0)::BIGINT AS own_minutes,
       count(*) AS subtree_stories, coalesce(sum(s.storypoints), 0)::BIGINT AS subtree_points,
       coalesce(sum(s.storypoints) FILTER (s.state = 5), 0)::BIGINT AS done_points,
       sum(m.minutes)::BIGINT AS subtree_minutes
FROM walk w JOIN stories s ON s.id = w.story_id JOIN story_minutes m ON m.id = s.id
GROUP BY w.ancestor_id
"""

TEAM_COMPONENTS = """
WITH RECURSIVE worked AS (
    SELECT * FROM (
        SELECT DISTINCT task_id, user_id FROM hourentries
        WHERE task_id IS NOT NULL AND minutesspent > 0 AND user_id IN (SELECT id FROM tracker_users)
    ) QUALIFY count(*) OVER (PARTITION BY task_id) <= 20
),
link AS (SELECT DISTINCT a.user_id, b.user_id AS other FROM worked a JOIN worked b USING (task_id)),
reach(user_id, other) AS (
    SELECT id, id FROM tracker_users
    UNION SELECT r.user_id, l.other FROM reach r JOIN link l ON l.user_id = r.other
)
SELECT user_id, min(other) AS team_id, count(*) AS team_size FROM reach GROUP BY user_id
"""

# Exact distinct counts to compare with the sketch estimates.
EXACT_ACTIVE_COUNTS = """
SELECT grain, if(grain = 'all', NULL, date_trunc(grain, date)::DATE) AS period_start,
       count(*) AS entry_count, count(DISTINCT user_id) AS active_users,
       count(DISTINCT task_id) AS active_tasks
FROM (SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain FROM hourentries)
WHERE date IS NOT NULL GROUP BY ALL
"""
