"""DuckDB reference SQL for the model-independent parts of :mod:`gridglow.plans.learning`."""

from gridglow.plans.inputs_sql import POSTS, center_of

ACTUAL_COUNTS_AFTER_TRAINING = f"""
WITH {POSTS},
trained AS (SELECT list(DISTINCT cell_id) FROM located WHERE received_at < '2024-01-01 00:05'),
later AS (SELECT DISTINCT minute_start FROM located WHERE received_at >= '2024-01-01 00:05')
SELECT cell_id, minute_start, count(t) AS actual
FROM (SELECT minute_start, unnest((FROM trained)) AS cell_id FROM later)
LEFT JOIN located USING (cell_id, minute_start)
GROUP BY ALL
"""

TRAINING_SPLIT = f"""
WITH {POSTS}
SELECT post_id, cell_id, cell_id IS NOT NULL AND received_at < '2024-01-01 00:10' AS teaches
FROM deliveries QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY t) = 1
"""

TOP_CELL_CENTERS = f"""
WITH {POSTS}
SELECT {center_of()} FROM located GROUP BY cell_id ORDER BY count(*) DESC, cell_id LIMIT 20
"""
