"""DuckDB SQL equivalents of the queries in `tallystar.queries.loads`.

Surrogate ids and change hashes have arbitrary values, so the SQL omits those columns.
"""

from tallystar.queries.exports_sql import (
    FACT_KEY,
    SECOND_LOAD_TIME,
    WITH_BOTH,
    WITH_CURRENT,
    build_hours_view_sql,
    same,
    build_upsert_sql,
)
from tallystar.queries.extracts_sql import REJECTED_ENTRIES

HOURS_REPORT = f"{WITH_CURRENT} SELECT * FROM hours_view"
TASK_DIMENSION = (
    f"{WITH_CURRENT} SELECT {SECOND_LOAD_TIME} AS lastupdated, * FROM di_task"
)
STORY_DIMENSION = (
    f"{WITH_CURRENT} SELECT {SECOND_LOAD_TIME} AS lastupdated, * FROM di_story"
)
HOURS_FACT = f"{WITH_CURRENT} SELECT {SECOND_LOAD_TIME} AS lastupdated, * FROM fact"

REFRESH_WAREHOUSE = f"{WITH_BOTH} SELECT * FROM refreshed_view"
REFRESH_TASK_DIMENSION = f"{WITH_BOTH} SELECT * FROM refreshed_task"
REFRESH_STORY_DIMENSION = f"{WITH_BOTH} SELECT * FROM refreshed_story"
REFRESH_HOURS_FACT = f"{WITH_BOTH} SELECT * FROM refreshed_fact"

REFRESH_UNCHANGED_RERUN = f"""{WITH_CURRENT},
size AS (
    SELECT 'di_task' AS table_name, count(*) AS n FROM di_task
    UNION ALL SELECT 'di_story', count(*) FROM di_story
    UNION ALL SELECT 'di_hourentry', count(*) FROM fact
)
SELECT run_no, table_name, if(run_no = 1, n, 0) AS inserted, 0::BIGINT AS updated,
       if(run_no = 2, n, 0) AS unchanged, 0::BIGINT AS vanished, n AS stored_rows,
       if(n > 0, {SECOND_LOAD_TIME}, NULL) AS latest_update
FROM (SELECT *, unnest([1, 2]) AS run_no FROM size)
"""

REFRESH_RESTART_AFTER_STOP = f"""{WITH_BOTH},
seen AS (
    SELECT 'stopped' AS moment, * FROM ({build_hours_view_sql("fact_prev", "di_story_prev", "di_task_prev")})
    UNION ALL SELECT 'restarted', * FROM refreshed_view
)
SELECT moment, project_id, count(*) AS report_rows, count(DISTINCT story_id) AS story_count,
       count(DISTINCT task_id) AS task_count, count(*) FILTER (task_state = 'Done') AS done_rows,
       sum(effort_spent_minutes)::BIGINT AS spent_minutes
FROM seen GROUP BY ALL
"""

REFRESH_WITH_PURGE = f"""{WITH_BOTH}
SELECT v.*, f.lastupdated FROM hours_view v JOIN refreshed_fact f ON {same(FACT_KEY, "v", "f")}
"""

REFRESH_CHANGED_MONTHS = """
WITH daily AS (
    SELECT run, date::DATE AS day, task_id, user_id, coalesce(sum(minutesspent), 0) AS minutes
    FROM (SELECT 1 AS run, * FROM hourentries_prev UNION ALL SELECT 2, * FROM hourentries)
    GROUP BY ALL
),
compared AS (
    SELECT *, count(*) OVER (PARTITION BY day, task_id, user_id, minutes) AS runs FROM daily
)
SELECT year(day)::INT AS date_year, month(day)::INT AS date_month,
       CASE WHEN min(run) = 2 THEN 'added' WHEN max(run) = 1 THEN 'removed'
            WHEN min(runs) = 2 THEN 'kept' ELSE 'replaced' END AS action,
       count(*) FILTER (run = 2) AS stored_rows,
       sum(if(run = 2, minutes, 0))::BIGINT AS spent_minutes
FROM compared GROUP BY ALL
"""

_UPGRADED_STORIES = """
SELECT s.*, if(s.story_id < 0, f.product_id, e.product_id) AS product_id,
       if(s.story_id < 0, f.product_name, e.product_name) AS product_name, e.parent_name
FROM di_story{0} s
LEFT JOIN ex_story{0} e ON e.id = s.story_id
LEFT JOIN full_sprint{0} f ON f.sprint_id = s.sprint_id
"""
UPGRADE_WAREHOUSE_SCHEMA = f"""{WITH_BOTH},
earlier AS ({_UPGRADED_STORIES.format("_prev")}), later AS ({_UPGRADED_STORIES.format("")})
SELECT story_id, product_id, product_name, parent_name, outcome, lastupdated
FROM ({build_upsert_sql("earlier", "later", "story_id")})
"""

MINUTES_RECONCILIATION = f"""{WITH_BOTH},
line(date_year, date_month, source, rejected, reported, stale) AS (
    SELECT year(date)::INT, month(date)::INT, coalesce(minutesspent, 0), 0::BIGINT, 0::BIGINT,
           0::BIGINT
    FROM hourentries
    UNION ALL
    SELECT year(date)::INT, month(date)::INT, 0, coalesce(minutesspent, 0), 0, 0
    FROM ({REJECTED_ENTRIES})
    UNION ALL
    SELECT date_year, date_month, 0, 0, effort_spent_minutes,
           if(outcome = 'vanished', effort_spent_minutes, 0)
    FROM refreshed_fact
)
SELECT date_year, date_month, sum(source)::BIGINT AS source_minutes,
       sum(rejected)::BIGINT AS rejected_minutes, sum(reported)::BIGINT AS reported_minutes,
       sum(stale)::BIGINT AS stale_minutes, 0::BIGINT AS difference
FROM line GROUP BY date_year, date_month
"""

STALE_FACT_CAUSES = f"""{WITH_BOTH}
SELECT {FACT_KEY}, effort_spent_minutes,
       CASE WHEN task_id NOT IN (SELECT task_id FROM di_task) THEN 'task_gone'
            WHEN story_id NOT IN (SELECT story_id FROM di_story) THEN 'story_gone'
            WHEN NOT EXISTS (SELECT 1 FROM fact f WHERE {same("story_id, task_id", "f", "v")})
                THEN 'task_moved'
            WHEN date_year IS NULL AND user_full_name IS NULL THEN 'first_booking'
            WHEN EXISTS (
                SELECT 1 FROM refreshed_fact f WHERE f.outcome = 'inserted'
                AND {same("story_id, task_id, date_year, date_month, date_day", "f", "v")})
                THEN 'user_changed'
            ELSE 'entries_changed' END AS cause
FROM refreshed_fact v WHERE outcome = 'vanished'
"""

LEGACY_ROW_HASH = f"""{WITH_BOTH},
hashed AS (
    SELECT run, story_id,
           md5(story_name || story_state || story_points || story_value
               || story_points_present::INT || story_value_present::INT || sprint_id || sprint_name
               || project_id || project_name || label) AS hash
    FROM (SELECT 1 AS run, * FROM di_story_prev UNION ALL SELECT 2, * FROM di_story)
)
SELECT r.story_id, a.hash AS old_hash, b.hash AS new_hash,
       CASE WHEN r.outcome = 'unchanged' THEN 'unchanged'
            WHEN a.hash IS NULL OR b.hash IS NULL THEN 'missed_null'
            WHEN a.hash = b.hash THEN 'missed_collision'
            ELSE 'detected' END AS verdict
FROM refreshed_story r
JOIN hashed a ON a.story_id = r.story_id AND a.run = 1
JOIN hashed b ON b.story_id = r.story_id AND b.run = 2
"""
