"""DuckDB reference queries for the non-random sampling jobs."""

ORDERED_FOLDS = """
SELECT id, cardio, row_number() OVER in_class AS class_pos, (ntile(10) OVER in_class)::INT AS fold
FROM patients WHERE cardio IS NOT NULL
WINDOW in_class AS (PARTITION BY cardio ORDER BY id)"""

CLASS_WEIGHTS = """
WITH weighted AS (
    SELECT cardio, count(*) AS n, 100 * n / sum(n) OVER () AS share_pct,
        sum(n) OVER () / (count(*) OVER () * n) AS class_weight
    FROM patients WHERE cardio IS NOT NULL GROUP BY cardio)
SELECT *, class_weight / (SELECT class_weight FROM weighted WHERE cardio = 0) AS relative_weight
FROM weighted"""
