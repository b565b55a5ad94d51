"""Shared DuckDB CTEs for export repair and the initial load, used by the other SQL modules."""

from string import Template

# $x is the export's table suffix; $sprint is the expression for a story's sprint id in its schema.
_PIPELINE_TEMPLATE = Template("""
product$x AS (SELECT id, name FROM backlogs$x WHERE backlogtype = 'Product'),
project$x AS (SELECT id, name, parent_id FROM backlogs$x WHERE backlogtype = 'Project'),
sprint$x AS (SELECT id, name, parent_id FROM backlogs$x WHERE backlogtype = 'Iteration'),
full_sprint$x AS (
    SELECT d.id AS product_id, d.name AS product_name, p.id AS project_id, p.name AS project_name,
           s.id AS sprint_id, s.name AS sprint_name
    FROM sprint$x s JOIN project$x p ON p.id = s.parent_id JOIN product$x d ON d.id = p.parent_id
),
story_label$x AS (
    SELECT story_id, string_agg(displayname, ',' ORDER BY displayname) AS label
    FROM story_labels$x WHERE story_id IS NOT NULL AND displayname IS NOT NULL GROUP BY story_id
),
planned_story$x AS (SELECT s.*, $sprint AS sprint_id FROM stories$x s),
placed_story$x AS (
    SELECT s.*, sp.name AS sprint_name, p.id AS project_id, p.name AS project_name,
           d.id AS product_id, d.name AS product_name
    FROM planned_story$x s
    LEFT JOIN sprint$x sp ON sp.id = s.sprint_id
    LEFT JOIN project$x above_sprint ON above_sprint.id = sp.parent_id
    LEFT JOIN project$x p ON p.id = coalesce(above_sprint.id, s.backlog_id)
    LEFT JOIN product$x above_project ON above_project.id = p.parent_id
    LEFT JOIN product$x d ON d.id = coalesce(above_project.id, s.backlog_id)
),
story_in_project$x AS (
    SELECT * REPLACE (
        coalesce(project_id, -(2 * product_id + 1)) AS project_id,
        if(project_id IS NULL AND product_id IS NOT NULL, 'None', project_name) AS project_name)
    FROM placed_story$x
),
ex_story$x AS (
    SELECT s.id, s.name, coalesce(c.id, -1) AS state_id, coalesce(c.name, 'Unknown') AS state,
           s.storypoints IS NOT NULL AS has_points, s.storyvalue IS NOT NULL AS has_value,
           coalesce(s.storypoints, 0) AS story_points, coalesce(s.storyvalue, 0) AS story_value,
           s.backlog_id, s.parent_id, parent.name AS parent_name, s.product_id, s.product_name,
           s.project_id, s.project_name,
           coalesce(s.sprint_id, if(s.project_id < 0, 2 * s.project_id, -(2 * s.project_id + 1)))
               AS sprint_id,
           if(s.sprint_id IS NULL AND s.project_id IS NOT NULL, 'None', s.sprint_name)
               AS sprint_name,
           l.label
    FROM story_in_project$x s
    LEFT JOIN state_code c ON c.id = s.state
    LEFT JOIN stories$x parent ON parent.id = s.parent_id
    LEFT JOIN story_label$x l ON l.story_id = s.id
),
ex_task$x AS (
    SELECT t.id AS task_id, t.name AS task_name,
           t.originalestimate IS NOT NULL AS has_original_estimate,
           t.effortleft IS NOT NULL AS has_effort_left,
           coalesce(t.originalestimate, 0) AS original_estimate,
           coalesce(t.effortleft, t.originalestimate, 0) AS effort_left,
           coalesce(c.id, -1) AS state_id, coalesce(c.name, 'Unknown') AS state,
           if(s.id IS NULL, t.iteration_id, s.sprint_id) AS sprint_id,
           coalesce(t.story_id, -(2 * f.sprint_id + 1)) AS story_id
    FROM tasks$x t
    LEFT JOIN state_code c ON c.id = t.state
    LEFT JOIN ex_story$x s ON s.id = t.story_id
    LEFT JOIN full_sprint$x f ON f.sprint_id = t.iteration_id
    UNION ALL
    SELECT -(4 * s.id + 1), 'None', false, false, 0, 0, -1, 'Unknown', s.sprint_id, s.id
    FROM ex_story$x s WHERE NOT EXISTS (SELECT 1 FROM tasks$x t WHERE t.story_id = s.id)
),
daily$x AS (
    SELECT h.backlog_id, h.story_id, h.task_id, year(h.date)::INT AS date_year,
           month(h.date)::INT AS date_month, day(h.date)::INT AS date_day,
           u.fullname AS user_full_name, coalesce(sum(h.minutesspent), 0)::BIGINT AS minutes_spent,
           count(*) AS entry_count
    FROM hourentries$x h JOIN tracker_users$x u ON u.id = h.user_id GROUP BY ALL
),
booked$x AS (
    SELECT d.minutes_spent, d.backlog_id, if(t.task_id IS NULL, d.story_id, t.story_id) AS story_id,
           coalesce(d.task_id, -(4 * s.id + 2)) AS task_id,
           d.date_year, d.date_month, d.date_day, d.user_full_name
    FROM daily$x d
    LEFT JOIN ex_task$x t ON t.task_id = d.task_id
    LEFT JOIN stories$x s ON s.id = d.story_id
),
idle_task$x AS (
    SELECT * FROM ex_task$x t
    WHERE NOT EXISTS (SELECT 1 FROM booked$x b WHERE b.task_id = t.task_id)
),
ex_hourentry$x AS (
    SELECT * FROM booked$x
    UNION ALL SELECT 0, NULL, story_id, task_id, NULL, NULL, NULL, NULL FROM idle_task$x
),
st_task$x AS (
    SELECT task_id, task_name, state AS task_state FROM ex_task$x
    UNION ALL SELECT DISTINCT task_id, 'None', 'Unknown' FROM booked$x WHERE task_id < 0
),
di_task$x AS (SELECT * FROM st_task$x WHERE task_name IS NOT NULL),
st_story$x AS (
    SELECT id AS story_id, name AS story_name, state AS story_state, story_points, story_value,
           has_points AS story_points_present, has_value AS story_value_present,
           sprint_id, sprint_name, project_id, project_name, label
    FROM ex_story$x
    UNION ALL
    SELECT DISTINCT t.story_id, 'None', 'Unknown', 0, 0, false, false,
           f.sprint_id, f.sprint_name, f.project_id, f.project_name, NULL
    FROM ex_task$x t JOIN full_sprint$x f ON f.sprint_id = t.sprint_id WHERE t.story_id < 0
),
di_story$x AS (
    SELECT * FROM st_story$x
    WHERE story_name IS NOT NULL AND sprint_id IS NOT NULL AND sprint_name IS NOT NULL
      AND project_id IS NOT NULL AND project_name IS NOT NULL
),
fact_minutes$x AS (
    SELECT h.story_id, h.task_id, h.date_year, h.date_month, h.date_day, h.user_full_name,
           sum(coalesce(t.original_estimate, 0))::BIGINT AS estimated,
           sum(coalesce(t.effort_left, 0))::BIGINT AS to_do, sum(h.minutes_spent)::BIGINT AS spent
    FROM ex_hourentry$x h
    JOIN di_task$x loaded_task ON loaded_task.task_id = h.task_id
    JOIN di_story$x loaded_story ON loaded_story.story_id = h.story_id
    LEFT JOIN ex_task$x t ON t.task_id = h.task_id
    GROUP BY ALL
),
fact$x AS (
    SELECT story_id, task_id, date_year, date_month, date_day, user_full_name,
           estimated AS original_estimate_minutes,
           (round(estimated / 6) / 10)::DECIMAL(12, 1) AS original_estimate_hours,
           to_do AS effort_left_minutes,
           (round(to_do / 6) / 10)::DECIMAL(12, 1) AS effort_left_hours,
           spent AS effort_spent_minutes,
           (round(spent / 6) / 10)::DECIMAL(12, 1) AS effort_spent_hours
    FROM fact_minutes$x
)""")

_STATE_CODES = """
WITH RECURSIVE state_code(id, name) AS (
    VALUES (0, 'Not started'), (1, 'Started'), (2, 'Pending'), (3, 'Blocked'), (4, 'Ready'),
           (5, 'Done'), (6, 'Deferred')
)"""

FACT_KEY = "story_id, task_id, date_year, date_month, date_day, user_full_name"
FIRST_LOAD_TIME = "TIMESTAMP '2024-12-01 00:00:00'"
SECOND_LOAD_TIME = "TIMESTAMP '2025-01-01 00:00:00'"


def build_hours_view_sql(fact_table: str, story_table: str, task_table: str) -> str:
    """Build the hours view query, joining the fact table to the story and task dimensions."""
    return f"""
    SELECT f.original_estimate_minutes, f.original_estimate_hours, f.effort_left_minutes,
           f.effort_left_hours, f.effort_spent_minutes, f.effort_spent_hours,
           f.date_year, f.date_month, f.date_day, f.user_full_name,
           s.story_id, s.story_name, s.story_state, s.story_points, s.story_value,
           s.story_points_present, s.story_value_present, s.sprint_id, s.sprint_name,
           s.project_id, s.project_name, s.label, t.task_id, t.task_name, t.task_state
    FROM {fact_table} f
    JOIN {story_table} s ON s.story_id = f.story_id
    JOIN {task_table} t ON t.task_id = f.task_id
    """


def same(columns: str, left_alias: str, right_alias: str) -> str:
    """Build a null-safe equality condition on the comma-separated ``columns``."""
    names = (name.strip() for name in columns.split(","))
    return " AND ".join(
        f"{left_alias}.{name} IS NOT DISTINCT FROM {right_alias}.{name}"
        for name in names
    )


def build_upsert_sql(previous: str, current: str, key: str) -> str:
    """Build a query that upserts ``current`` into ``previous``, adding outcome and load time."""
    return f"""
    SELECT *, 'unchanged' AS outcome, {FIRST_LOAD_TIME} AS lastupdated
    FROM (SELECT * FROM {current} INTERSECT SELECT * FROM {previous})
    UNION ALL
    SELECT *,
           if(EXISTS (SELECT 1 FROM {previous} a WHERE {same(key, "a", "b")}), 'updated', 'inserted'),
           {SECOND_LOAD_TIME}
    FROM (SELECT * FROM {current} EXCEPT SELECT * FROM {previous}) b
    UNION ALL
    SELECT *, 'vanished', {FIRST_LOAD_TIME}
    FROM {previous} a WHERE NOT EXISTS (SELECT 1 FROM {current} b WHERE {same(key, "a", "b")})
    """


_CURRENT_CTES = _PIPELINE_TEMPLATE.substitute(x="", sprint="s.iteration_id")
_PREVIOUS_CTES = _PIPELINE_TEMPLATE.substitute(
    x="_prev", sprint="(SELECT id FROM sprint_prev WHERE id = s.backlog_id)"
)

WITH_CURRENT = f"""{_STATE_CODES}, {_CURRENT_CTES},
hours_view AS ({build_hours_view_sql("fact", "di_story", "di_task")})
"""

WITH_BOTH = f"""{WITH_CURRENT}, {_PREVIOUS_CTES},
refreshed_task AS ({build_upsert_sql("di_task_prev", "di_task", "task_id")}),
refreshed_story AS ({build_upsert_sql("di_story_prev", "di_story", "story_id")}),
refreshed_fact AS ({build_upsert_sql("fact_prev", "fact", FACT_KEY)}),
refreshed_view AS ({build_hours_view_sql("refreshed_fact", "refreshed_story", "refreshed_task")})
"""
