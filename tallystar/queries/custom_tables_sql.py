"""DuckDB reference SQL for `tallystar.queries.custom_tables`.

Surrogate key values are arbitrary, so those columns are omitted unless the query guarantees
consecutive keys.
"""

from tallystar.queries.exports_sql import (
    FIRST_LOAD_TIME,
    SECOND_LOAD_TIME,
    build_upsert_sql,
)

_THIRD_LOAD_TIME = "TIMESTAMP '2025-01-02 00:00:00'"

_USER_TASKS = """
SELECT user_id, task_id, sum(minutesspent)::BIGINT AS spent_minutes, max(date) AS last_date
FROM {} GROUP BY ALL
"""
LOAD_DIMENSION = f"""
WITH earlier AS ({_USER_TASKS.format("hourentries_prev")}),
     later AS ({_USER_TASKS.format("hourentries")})
{build_upsert_sql("earlier", "later", "user_id, task_id")}
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in "minutesspent backlog_id story_id task_id date user_id description".split()
)
CLASSIFY_CHANGES = f"""
SELECT id AS entry_id, 'I' AS action, NULL::VARCHAR AS changed_columns
FROM hourentries ANTI JOIN hourentries_prev USING (id)
UNION ALL
SELECT id, 'V', NULL FROM hourentries_prev ANTI JOIN hourentries USING (id)
UNION ALL
SELECT a.id, 'U', concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS changed
FROM hourentries_prev a JOIN hourentries b ON b.id = a.id WHERE changed <> ''
"""

ASSIGN_SURROGATE_KEYS = """
WITH seen AS (
    SELECT task_id, user_id, date::DATE AS work_day, min(run_no) AS run_no
    FROM (SELECT 1 AS run_no, * FROM hourentries_prev UNION ALL SELECT 2, * FROM hourentries)
    GROUP BY ALL
)
SELECT task_id, user_id, work_day,
       row_number() OVER (
           ORDER BY run_no, task_id NULLS FIRST, user_id NULLS FIRST, work_day NULLS FIRST) AS id,
       run_no
FROM seen
"""

SHADOW_DIMENSIONS = f"""
WITH earlier AS (SELECT id, name, state FROM stories_prev),
     later AS (SELECT id, name, state FROM stories)
SELECT id AS story_id, id AS parent_story_id, name AS parent_name, state AS parent_state,
       id AS booked_story_id, name AS booked_name, state AS booked_state, lastupdated
FROM ({build_upsert_sql("earlier", "later", "id")})
"""

AFTER_MATCH_HOOK = """
WITH ruled AS (
    SELECT b.id, if(trim(b.name, ' ') = trim(a.name, ' '), a.name, b.name) AS name,
           coalesce(b.originalestimate, a.originalestimate) AS estimate
    FROM tasks b LEFT JOIN tasks_prev a ON a.id = b.id
)
SELECT r.id AS task_id, r.name, r.estimate AS originalestimate,
       r.name IS DISTINCT FROM b.name OR r.estimate IS DISTINCT FROM b.originalestimate AS adjusted,
       CASE WHEN a.id IS NULL THEN 'I'
            WHEN r.name IS DISTINCT FROM a.name OR r.estimate IS DISTINCT FROM a.originalestimate
                THEN 'U' END AS action
FROM ruled r JOIN tasks b ON b.id = r.id LEFT JOIN tasks_prev a ON a.id = r.id
"""

AFTER_LOAD_HOOK = f"""
SELECT coalesce(a.id, b.id) AS task_id, if(a.id IS NULL, b.name, a.name) AS name,
       if(a.id IS NULL, b.state, a.state) AS state,
       CASE WHEN a.id IS NULL THEN {SECOND_LOAD_TIME}
            WHEN b.id IS NULL THEN {FIRST_LOAD_TIME}
            WHEN a.name IS DISTINCT FROM b.name OR a.state IS DISTINCT FROM b.state
                THEN {_THIRD_LOAD_TIME}
            ELSE {FIRST_LOAD_TIME} END AS lastupdated,
       if(a.id IS NULL, {_THIRD_LOAD_TIME}, NULL) AS deleted_at,
       (a.id IS NULL OR b.id IS NULL)::INT AS times_vanished
FROM tasks_prev a FULL JOIN tasks b ON b.id = a.id
"""

SQL_TRANSFORM_LOAD = f"""
SELECT {SECOND_LOAD_TIME} AS lastupdated, s.id AS sprint_id, s.name AS sprint_name,
       p.id AS project_id, p.name AS project_name,
       (SELECT count(*) FROM stories WHERE iteration_id = s.id) AS story_count,
       (SELECT coalesce(sum(storypoints), 0)::BIGINT FROM stories WHERE iteration_id = s.id)
           AS total_points
FROM backlogs s LEFT JOIN backlogs p ON p.id = s.parent_id AND p.backlogtype = 'Project'
WHERE s.backlogtype = 'Iteration'
"""

STAR_JOIN_ROLES = """
SELECT s.id, s.name, s.state, s.storypoints, s.storyvalue,
       b.name AS backlog_name, b.backlogtype AS backlog_backlogtype,
       i.name AS sprint_name, i.backlogtype AS sprint_backlogtype
FROM stories s JOIN backlogs b ON b.id = s.backlog_id JOIN backlogs i ON i.id = s.iteration_id
"""

TASK_HISTORY_VERSIONS = f"""
WITH steady AS (SELECT id, story_id, state FROM tasks INTERSECT
                SELECT id, story_id, state FROM tasks_prev)
SELECT a.id AS task_id, {FIRST_LOAD_TIME} AS valid_from,
       if(a.id IN (SELECT id FROM steady), NULL, {SECOND_LOAD_TIME}) AS valid_to,
       a.story_id, a.state, if(b.id IS NULL, a.name, b.name) AS name
FROM tasks_prev a LEFT JOIN tasks b ON b.id = a.id
UNION ALL
SELECT id, {SECOND_LOAD_TIME}, NULL, story_id, state, name
FROM tasks WHERE id NOT IN (SELECT id FROM steady)
"""

_BOOKINGS = """
SELECT h.id, h.minutesspent, h.date, u.id AS worker, s.id AS booked, p.id AS parent
FROM hourentries{0} h
LEFT JOIN tasks{0} t ON t.id = h.task_id
LEFT JOIN tracker_users{0} u ON u.id = h.user_id
LEFT JOIN stories{0} s ON s.id = if(h.task_id IS NULL, h.story_id, t.story_id)
LEFT JOIN stories{0} p ON p.id = s.parent_id
"""
DECLARED_STAR_LASTING_VIEW = f"""
WITH booking AS (
    {_BOOKINGS.format("")}
    UNION ALL {_BOOKINGS.format("_prev")} WHERE h.id NOT IN (SELECT id FROM hourentries)
),
person AS (
    FROM tracker_users UNION ALL FROM tracker_users_prev ANTI JOIN tracker_users USING (id)
),
story AS (
    SELECT id, name, state FROM stories
    UNION ALL SELECT id, name, state FROM stories_prev ANTI JOIN stories USING (id)
)
SELECT b.id AS entry_id, b.minutesspent, b.date, u.id AS worker_user_id,
       u.fullname AS worker_fullname, s.id AS booked_story_id, s.name AS booked_name,
       s.state AS booked_state, p.id AS parent_story_id, p.name AS parent_name,
       p.state AS parent_state
FROM booking b
JOIN person u ON u.id = b.worker JOIN story s ON s.id = b.booked JOIN story p ON p.id = b.parent
"""
