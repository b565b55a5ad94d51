"""DuckDB SQL reference implementations of `tallystar.queries.steps`, omitting arbitrary IDs."""

from tallystar.queries.exports_sql import WITH_BOTH, WITH_CURRENT, build_upsert_sql

OPTIONAL_COLUMN = "SELECT *, NULL::BIGINT AS iteration_id FROM stories_prev"

DEFAULT_WITH_FLAG = f"""{WITH_CURRENT}
SELECT id, has_points, has_value, story_points, story_value FROM ex_story
"""

DECODE_STATE = f"{WITH_CURRENT} SELECT id, state_id, state FROM ex_story"
CONCAT_LABELS = f"{WITH_CURRENT} SELECT * FROM story_label"
ATTACH_LABELS = f"{WITH_CURRENT} SELECT id, name, label FROM ex_story"
ATTACH_PARENT_NAME = f"{WITH_CURRENT} SELECT id, parent_id, parent_name FROM ex_story"

RESOLVE_BACKLOG = f"""{WITH_CURRENT}
SELECT s.id, d.id AS product_id, d.name AS product_name, p.id AS project_id, p.name AS project_name,
       i.id AS sprint_id, i.name AS sprint_name
FROM stories s
LEFT JOIN sprint i ON i.id = s.backlog_id
LEFT JOIN project p ON p.id = coalesce(i.parent_id, s.backlog_id)
LEFT JOIN product d ON d.id = coalesce(p.parent_id, s.backlog_id)
"""

SPRINT_FROM_ITERATION = (
    f"{WITH_CURRENT} SELECT id, sprint_id, sprint_name FROM placed_story"
)
SPRINT_FROM_BACKLOG = (
    f"{WITH_BOTH} SELECT id, sprint_id, sprint_name FROM placed_story_prev"
)

FILL_ANCESTORS = f"""{WITH_CURRENT}
SELECT id, product_id, product_name, project_id, project_name, sprint_id, sprint_name
FROM placed_story
"""

ADD_PLACEHOLDER_PROJECTS = f"""{WITH_CURRENT}
SELECT DISTINCT -(2 * product_id + 1) AS id, 'None' AS name, product_id
FROM placed_story WHERE project_id IS NULL AND product_id IS NOT NULL
"""

ADD_PLACEHOLDER_SPRINTS = f"""{WITH_CURRENT}
SELECT DISTINCT sprint_id AS id, 'None' AS name, project_id FROM ex_story WHERE sprint_id < 0
"""

MAP_UNKNOWN_CODE = (
    "SELECT id, state, if(state BETWEEN 0 AND 6, state, -1) AS state_id FROM tasks"
)

DEFAULT_EFFORT = f"""{WITH_CURRENT}
SELECT task_id AS id, has_original_estimate, has_effort_left, original_estimate, effort_left
FROM ex_task WHERE task_id > 0
"""

SPRINTS_WITH_ORPHAN_TASKS = f"""{WITH_CURRENT}
SELECT * FROM full_sprint WHERE sprint_id IN (SELECT iteration_id FROM tasks WHERE story_id IS NULL)
"""

ADD_PLACEHOLDER_STORIES = f"""{WITH_CURRENT}
SELECT t.id, t.iteration_id, e.story_id FROM tasks t JOIN ex_task e ON e.task_id = t.id
"""

INHERIT_SPRINT = f"""{WITH_CURRENT}
SELECT e.task_id, t.iteration_id AS own_sprint_id, e.sprint_id
FROM tasks t JOIN ex_task e ON e.task_id = t.id
"""

STORIES_WITHOUT_TASKS = (
    "SELECT s.id, s.name FROM stories s ANTI JOIN tasks t ON t.story_id = s.id"
)
ADD_TASKS_FOR_EMPTY_STORIES = f"{WITH_CURRENT} SELECT * FROM ex_task WHERE task_id < 0"

ATTACH_USER = """
SELECT h.id, h.user_id, u.fullname AS user_full_name
FROM hourentries h JOIN tracker_users u ON u.id = h.user_id
"""

DATE_PARTS = """
SELECT id, year(date)::INT AS date_year, month(date)::INT AS date_month, day(date)::INT AS date_day
FROM hourentries
"""

MINUTES_TO_HOURS = """
SELECT id, minutesspent, (round(minutesspent / 6) / 10)::DECIMAL(12, 1) AS hours FROM hourentries
"""

DAILY_MINUTES = f"{WITH_CURRENT} SELECT * FROM daily"
INHERIT_STORY = f"{WITH_CURRENT} SELECT * FROM booked"

STORIES_WITH_DIRECT_HOURS = f"""{WITH_CURRENT}
SELECT id, name FROM stories WHERE id IN (SELECT story_id FROM daily WHERE task_id IS NULL)
"""

ADD_TASKS_FOR_DIRECT_HOURS = f"""{WITH_CURRENT}
SELECT -(4 * id + 2) AS task_id, 'None' AS task_name, false AS has_original_estimate,
       false AS has_effort_left, 0 AS original_estimate, 0 AS effort_left, -1 AS state_id,
       'Unknown' AS state, sprint_id, id AS story_id
FROM ex_story WHERE id IN (SELECT story_id FROM daily WHERE task_id IS NULL)
"""

TASKS_WITHOUT_HOURS = (
    f"{WITH_CURRENT} SELECT task_id, task_name, story_id FROM idle_task"
)
ZERO_FILL_HOURS = (
    f"{WITH_CURRENT} SELECT * FROM ex_hourentry EXCEPT ALL SELECT * FROM booked"
)
STAGE_TASKS = f"{WITH_CURRENT} SELECT * FROM st_task"
STAGE_STORIES = f"{WITH_CURRENT} SELECT * FROM st_story"

LOOKUP_SURROGATE_KEYS = f"""{WITH_CURRENT}
SELECT DISTINCT story_id, task_id, s_id, t_id FROM fact
JOIN (SELECT story_id, row_number() OVER (ORDER BY story_id) AS s_id FROM di_story) USING (story_id)
JOIN (SELECT task_id, row_number() OVER (ORDER BY task_id) AS t_id FROM di_task) USING (task_id)
"""

EFFORT_FACTS = f"{WITH_CURRENT} SELECT * FROM fact"

ROW_HASH = """
SELECT id,
       md5('{' || concat_ws(',', '"effortleft":' || effortleft,
                            '"originalestimate":' || originalestimate, '"state":' || state) || '}')
           AS safe_hash,
       md5(originalestimate || '' || effortleft || state) AS concat_hash
FROM tasks
"""

MATCH_NATURAL_KEYS = """
SELECT coalesce(a.id, b.id) AS task_id, b.id IS NOT NULL AS is_staged, b.name AS task_name,
       a.id IS NOT NULL AS is_stored, a.name AS stored_name
FROM tasks_prev a FULL JOIN tasks b ON b.id = a.id
"""

_WITH_TWO_LOADS = f"""{WITH_BOTH},
earlier AS (SELECT * FROM st_task_prev WHERE task_id > 0),
later AS (SELECT * FROM st_task WHERE task_id > 0),
loaded AS ({build_upsert_sql("earlier", "later", "task_id")})
"""

INSERT_NEW = f"{_WITH_TWO_LOADS} SELECT * FROM later ANTI JOIN earlier USING (task_id)"

OVERWRITE_CHANGED = f"""{_WITH_TWO_LOADS}
SELECT b.task_id, b.task_name, b.task_state, a.task_name AS old_name, a.task_state AS old_state
FROM loaded b JOIN earlier a USING (task_id) WHERE outcome = 'updated'
"""

STAMP_LOAD_TIME = f"{_WITH_TWO_LOADS} SELECT task_id, lastupdated FROM loaded"

BACKFILL_KEYS = f"""{_WITH_TWO_LOADS}
SELECT task_id, task_name, task_state,
       CASE outcome WHEN 'inserted' THEN 'I' WHEN 'updated' THEN 'U' END AS action
FROM loaded WHERE outcome <> 'vanished'
"""

VANISHED_KEYS = (
    f"{_WITH_TWO_LOADS} SELECT * FROM earlier ANTI JOIN later USING (task_id)"
)
REPLACE_TABLE = "SELECT * FROM tasks"
