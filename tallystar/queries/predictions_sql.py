"""DuckDB SQL equivalents of `tallystar.queries.predictions`, excluding model output columns."""

from tallystar.queries.reports_sql import WITH_DATED_HOURS

_FINISHED_TASKS = """
SELECT t.id, t.originalestimate, sum(h.minutesspent)::BIGINT AS actual
FROM tasks{0} t JOIN hourentries{0} h ON h.task_id = t.id
WHERE t.state = 5 GROUP BY ALL HAVING actual > 0
"""
_WITH_FINISHED = f"WITH history AS ({_FINISHED_TASKS.format('_prev')}), done AS ({_FINISHED_TASKS.format('')})"

PREDICT_TASK_EFFORT = f"""{_WITH_FINISHED}
SELECT t.id AS task_id,
       if(t.originalestimate > 0, t.originalestimate,
          (SELECT coalesce(geomean(actual), 60) FROM history)) AS baseline_minutes,
       d.actual AS actual_minutes
FROM tasks t LEFT JOIN done d ON d.id = t.id WHERE t.id NOT IN (SELECT id FROM history)
"""

PREDICT_TASK_OVERRUN = f"""{_WITH_FINISHED}
SELECT t.id AS task_id, d.actual > t.originalestimate AS overran
FROM tasks t LEFT JOIN done d ON d.id = t.id
WHERE t.originalestimate > 0 AND t.id NOT IN (SELECT id FROM history WHERE originalestimate > 0)
"""

SUGGEST_STORY_POINTS = """
SELECT id AS story_id, if(storypoints > 0, storypoints, NULL) AS actual_points
FROM stories WHERE id NOT IN (SELECT id FROM stories_prev WHERE storypoints > 0)
"""

FORECAST_PROJECT_MINUTES = f"""{WITH_DATED_HOURS},
so_far AS (
    SELECT project_id,
           sum(effort_spent_minutes) / ((DATE '2024-12-02' - min(week_start)) / 7) AS mean_week
    FROM dated WHERE day < DATE '2024-12-02' GROUP BY project_id
),
ahead AS (SELECT *, DATE '2024-12-02' + unnest([0, 7, 14, 21]) AS week_start FROM so_far)
SELECT project_id, week_start, mean_week AS baseline_minutes,
       coalesce(sum(effort_spent_minutes), 0)::BIGINT AS actual_minutes
FROM ahead LEFT JOIN dated USING (project_id, week_start) GROUP BY ALL
"""

CLUSTER_WORK_PATTERNS = """
SELECT user_id, avg((date::TIME < TIME '09:00')::INT) AS early_share,
       avg((date::TIME >= TIME '13:00')::INT) AS late_share,
       avg((isodow(date) > 5)::INT) AS weekend_share
FROM hourentries WHERE date IS NOT NULL AND user_id IN (SELECT id FROM tracker_users)
GROUP BY user_id HAVING count(*) >= 10
"""
