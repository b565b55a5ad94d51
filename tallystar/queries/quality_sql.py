"""DuckDB SQL equivalents of the queries in `tallystar.queries.quality`."""

EMPTY_TO_NULL = """
SELECT * REPLACE (nullif(name, '') AS name, nullif(description, '') AS description) FROM stories
"""

CHECK_COLUMNS = """
WITH text(table_name, column_name, row_id, value) AS (
    SELECT 'backlogs', 'name', id, name FROM backlogs
    UNION ALL SELECT 'stories', 'name', id, name FROM stories
    UNION ALL SELECT 'tasks', 'name', id, name FROM tasks
    UNION ALL SELECT 'tracker_users', 'fullname', id, fullname FROM tracker_users
    UNION ALL SELECT 'story_labels', 'displayname', story_id, string_agg(displayname, ',')
              FROM story_labels WHERE story_id IS NOT NULL GROUP BY story_id
),
number(table_name, column_name, row_id, value) AS (
    SELECT 'hourentries', 'minutesspent', id, minutesspent FROM hourentries
    UNION ALL SELECT 'tasks', 'originalestimate', id, originalestimate FROM tasks
    UNION ALL SELECT 'tasks', 'effortleft', id, effortleft FROM tasks
)
SELECT * EXCLUDE (value), 'required' AS rule, NULL::BIGINT AS observed
FROM text WHERE value IS NULL AND column_name = 'name'
UNION ALL
SELECT * EXCLUDE (value), 'required', NULL
FROM number WHERE value IS NULL AND column_name = 'minutesspent'
UNION ALL
SELECT * EXCLUDE (value), 'too_long', length(value) FROM text WHERE length(value) > 255
UNION ALL
SELECT * EXCLUDE (value), 'out_of_range', value FROM number WHERE value < 0 OR value > 2147483647
"""

CHECK_UNIQUE = """
WITH held(rule, key_id, key_text) AS (
    SELECT 'label', story_id, displayname FROM story_labels
    UNION ALL SELECT 'user_name', NULL, fullname FROM tracker_users
    UNION ALL SELECT 'backlog_name', parent_id, name FROM backlogs
    UNION ALL SELECT 'task_name', story_id, name FROM tasks
    UNION ALL SELECT 'backlogs_id', id, NULL FROM backlogs
    UNION ALL SELECT 'stories_id', id, NULL FROM stories
    UNION ALL SELECT 'tasks_id', id, NULL FROM tasks
    UNION ALL SELECT 'hourentries_id', id, NULL FROM hourentries
    UNION ALL SELECT 'tracker_users_id', id, NULL FROM tracker_users
)
SELECT *, count(*) AS copies FROM held GROUP BY ALL HAVING copies > 1
"""

CHECK_FOREIGN_KEYS = """
WITH wanted(table_name, column_name, id, kind) AS (
    SELECT 'backlogs', 'parent_id', parent_id, if(backlogtype = 'Project', 'Product', 'Project')
    FROM backlogs WHERE backlogtype IN ('Project', 'Iteration')
    UNION ALL SELECT 'stories', 'backlog_id', backlog_id, 'backlog' FROM stories
    UNION ALL SELECT 'stories', 'iteration_id', iteration_id, 'Iteration' FROM stories
    UNION ALL SELECT 'stories', 'parent_id', parent_id, 'story' FROM stories
    UNION ALL SELECT 'story_labels', 'story_id', story_id, 'story' FROM story_labels
    UNION ALL SELECT 'tasks', 'iteration_id', iteration_id, 'Iteration' FROM tasks
    UNION ALL SELECT 'tasks', 'story_id', story_id, 'story' FROM tasks
    UNION ALL SELECT 'hourentries', 'backlog_id', backlog_id, 'backlog' FROM hourentries
    UNION ALL SELECT 'hourentries', 'story_id', story_id, 'story' FROM hourentries
    UNION ALL SELECT 'hourentries', 'task_id', task_id, 'task' FROM hourentries
    UNION ALL SELECT 'hourentries', 'user_id', user_id, 'user' FROM hourentries
),
present(id, kind) AS (
    SELECT id, backlogtype FROM backlogs WHERE backlogtype IN ('Product', 'Project', 'Iteration')
    UNION ALL SELECT id, 'backlog' FROM backlogs
    UNION ALL SELECT id, 'story' FROM stories
    UNION ALL SELECT id, 'task' FROM tasks
    UNION ALL SELECT id, 'user' FROM tracker_users
)
SELECT table_name, column_name, id AS missing_id, count(*) AS row_count
FROM wanted ANTI JOIN present USING (id, kind) WHERE id IS NOT NULL GROUP BY ALL
"""

HIERARCHY_CONFLICTS = """
WITH planned AS (
    SELECT s.id, home.id AS home_id, home.backlogtype AS home_type,
           p.id AS project_id, d.id AS product_id
    FROM stories s
    JOIN backlogs home ON home.id = s.backlog_id
    JOIN backlogs i ON i.id = s.iteration_id AND i.backlogtype = 'Iteration'
    JOIN backlogs p ON p.id = i.parent_id AND p.backlogtype = 'Project'
    LEFT JOIN backlogs d ON d.id = p.parent_id AND d.backlogtype = 'Product'
)
SELECT 'story_project' AS kind, id AS row_id, home_id AS own_id, project_id AS inherited_id
FROM planned WHERE home_type = 'Project' AND project_id <> home_id
UNION ALL
SELECT 'story_product', id, home_id, product_id
FROM planned WHERE home_type = 'Product' AND product_id <> home_id
UNION ALL
SELECT 'task_sprint', t.id, t.iteration_id, s.iteration_id
FROM tasks t JOIN stories s ON s.id = t.story_id
WHERE t.iteration_id IS NOT NULL AND t.iteration_id IS DISTINCT FROM s.iteration_id
UNION ALL
SELECT 'entry_story', h.id, h.story_id, t.story_id
FROM hourentries h JOIN tasks t ON t.id = h.task_id
WHERE h.story_id IS NOT NULL AND h.story_id IS DISTINCT FROM t.story_id
"""
