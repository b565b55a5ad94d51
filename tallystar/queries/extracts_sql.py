"""DuckDB SQL equivalents of the queries in `tallystar.queries.extracts`."""

from tallystar.queries.exports_sql import WITH_BOTH, WITH_CURRENT

SPLIT_BACKLOGS = """
SELECT CASE b.backlogtype WHEN 'Iteration' THEN 'sprint' ELSE lower(b.backlogtype) END AS level,
       b.id, b.name,
       if(b.backlogtype = 'Project', b.parent_id, NULL) AS product_id,
       if(b.backlogtype = 'Iteration', b.parent_id, NULL) AS project_id,
       b.backlogtype = 'Product' OR b.parent_id IS NULL OR p.id IS NOT NULL AS parent_ok
FROM backlogs b
LEFT JOIN backlogs p
  ON p.id = b.parent_id AND p.backlogtype = if(b.backlogtype = 'Project', 'Product', 'Project')
WHERE b.backlogtype IN ('Product', 'Project', 'Iteration')
"""

CONFORM_STORIES = f"{WITH_CURRENT} SELECT * FROM ex_story"
CONFORM_STORIES_LEGACY = f"{WITH_BOTH} SELECT * FROM ex_story_prev"
CONFORM_TASKS = f"{WITH_CURRENT} SELECT * FROM ex_task"
CONFORM_HOURS = f"{WITH_CURRENT} SELECT * FROM ex_hourentry"

REJECTED_ENTRIES = """
SELECT * FROM (
    SELECT h.id AS entry_id,
           CASE WHEN u.id IS NULL THEN 'unknown_user'
                WHEN coalesce(h.task_id, h.story_id, h.backlog_id) IS NULL THEN 'no_target'
                WHEN coalesce(h.task_id, h.story_id) IS NULL THEN 'backlog_only'
                WHEN h.task_id IS NOT NULL AND t.task_id IS NULL THEN 'unknown_task'
                WHEN h.task_id IS NOT NULL AND t.task_name IS NULL THEN 'task_quarantined'
                WHEN staged.story_id IS NULL THEN 'no_story'
                WHEN loaded.story_id IS NULL THEN 'story_quarantined' END AS reason,
           h.minutesspent, h.date, h.user_id
    FROM hourentries h
    LEFT JOIN tracker_users u ON u.id = h.user_id
    LEFT JOIN ex_task t ON t.task_id = h.task_id
    LEFT JOIN st_story staged ON staged.story_id = if(h.task_id IS NULL, h.story_id, t.story_id)
    LEFT JOIN di_story loaded ON loaded.story_id = staged.story_id
) WHERE reason IS NOT NULL
"""
REJECTED_HOURS = WITH_CURRENT + REJECTED_ENTRIES

PLACEHOLDER_MEMBERS = f"""{WITH_CURRENT},
made_project AS (
    SELECT project_id AS stable_id, product_id AS parent_id,
           -row_number() OVER (ORDER BY product_id) AS dense_id
    FROM (SELECT DISTINCT project_id, product_id FROM ex_story WHERE project_id < 0)
),
made_sprint AS (
    SELECT DISTINCT s.sprint_id, coalesce(p.dense_id, s.project_id) AS parent_id
    FROM ex_story s LEFT JOIN made_project p ON p.stable_id = s.project_id WHERE s.sprint_id < 0
),
made_task AS (
    SELECT 'empty_story_task' AS kind, task_id, story_id FROM ex_task WHERE task_id < 0
    UNION SELECT 'direct_hours_task', task_id, story_id FROM booked WHERE task_id < 0
)
SELECT 'project' AS kind, * FROM made_project
UNION ALL
SELECT 'sprint', *, -row_number() OVER (ORDER BY parent_id) FROM made_sprint
UNION ALL
SELECT 'story', story_id, sprint_id, -row_number() OVER (ORDER BY sprint_id)
FROM st_story WHERE story_id < 0
UNION ALL
SELECT *,
       coalesce((SELECT min(id) FROM tasks), 0) - row_number() OVER (ORDER BY kind DESC, story_id)
FROM made_task
"""
