"""DuckDB reference queries for the exploration jobs."""

from riskloom.plans.shared_sql import code, expand_template
from riskloom.schemas import MEASURES, PATIENT_TYPES

_NUMERIC_COLUMNS = (*MEASURES, "cardio")

_CELLS_CTE = f"""
cells AS (
    SELECT id, unnest([{expand_template("'@'", _NUMERIC_COLUMNS)}, 'bp_category_numeric']) AS column_name,
        unnest([{expand_template("@::DOUBLE", _NUMERIC_COLUMNS)}, {code("bp_category")}]) AS x
    FROM patients),
present AS (SELECT * FROM cells WHERE isfinite(x))"""

_PRESENT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{dtype}' AS data_type, count(*) AS n_rows,
        count({name}) FILTER ({"true" if dtype == "string" else f"isfinite({name}::DOUBLE)"})
            AS n_present FROM patients""" for name, dtype in PATIENT_TYPES.items()
)

COLUMN_SUMMARY = f"""
WITH {_CELLS_CTE}
SELECT column_name, data_type, n_rows, n_present, n_rows - n_present AS n_missing,
    100 * (n_rows - n_present) / nullif(n_rows, 0) AS missing_pct, avg(x) AS mean,
    stddev_samp(x) AS stddev, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM ({_PRESENT_COUNTS}) LEFT JOIN present USING (column_name)
GROUP BY column_name, data_type, n_rows, n_present"""

TEXT_PROFILE = """
SELECT column_name, count(*) - count(text) AS n_missing, count(DISTINCT text) AS n_distinct,
    first(text ORDER BY n DESC, text) AS commonest, min(length(text))::INT AS min_length,
    max(length(text))::INT AS max_length, avg(length(text)) AS mean_length
FROM (SELECT *, count(text) OVER (PARTITION BY column_name, text) AS n FROM patients
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (bp_category, bp_category_encoded)))
GROUP BY column_name"""

HISTOGRAMS = f"""
WITH {_CELLS_CTE},
spread AS (
    SELECT column_name, count(*) AS n, min(x) AS smallest, max(x) - min(x) AS r,
        quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM present GROUP BY ALL),
axes AS (
    SELECT *, if(r = 0, smallest - 0.5, smallest) AS low, if(r = 0, 1, r) AS span,
        if(r = 0, 1, ceil(greatest(log2(n) + 1, r * pow(n, 1 / 3) / nullif(2 * iqr, 0))))::BIGINT
            AS n_bins
    FROM spread)
SELECT column_name, bin_no, n_bins, low + bin_no * span / n_bins AS bin_start,
    low + (bin_no + 1) * span / n_bins AS bin_end, count(*) AS n_values,
    count(*) / (n * span / n_bins) AS density
FROM (SELECT *, least(floor((x - low) * n_bins / span), n_bins - 1)::BIGINT AS bin_no
    FROM present JOIN axes USING (column_name))
GROUP BY column_name, bin_no, n_bins, low, span, n"""

SCALED_HISTOGRAMS = f"""
WITH {_CELLS_CTE},
filled AS (
    SELECT column_name, if(isfinite(x), x, middle) AS x FROM cells
    JOIN (SELECT column_name, median(x) AS middle FROM present GROUP BY ALL) USING (column_name)
    WHERE column_name IN ({expand_template("'@'", MEASURES[:5])})),
axes AS (
    SELECT column_name, min(x) AS low, max(x) - min(x) AS span, avg(x) AS mean, stddev_pop(x) AS sd
    FROM filled GROUP BY ALL HAVING span > 0)
SELECT column_name, bin_no::INT AS bin_no, (low + bin_no * span / 30 - mean) / sd AS z_start,
    (low + (bin_no + 1) * span / 30 - mean) / sd AS z_end, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(30)) AS bin_no FROM axes)
LEFT JOIN (SELECT column_name, least(floor(30 * (x - low) / span), 29) AS bin_no, count(*) AS n
    FROM filled JOIN axes USING (column_name) GROUP BY ALL) USING (column_name, bin_no)"""

DENSITY_CURVES = f"""
WITH {_CELLS_CTE},
grid AS (
    SELECT column_name, point_no, h, low - 3 * h + point_no * (high - low + 6 * h) / 199 AS place
    FROM (SELECT column_name, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS low,
            max(x) AS high, unnest(range(200)) AS point_no
        FROM present GROUP BY column_name HAVING low < high))
SELECT column_name, point_no::INT AS point_no, h AS bandwidth, place AS x,
    avg(exp(-pow((place - present.x) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density
FROM grid JOIN present USING (column_name)
GROUP BY column_name, point_no, h, place"""

CORRELATIONS = f"""
WITH {_CELLS_CTE},
names AS (SELECT [{expand_template("'@'", _NUMERIC_COLUMNS)}, 'bp_category_numeric'] AS listed)
SELECT column_a, column_b, count(a) AS n,
    if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS r
FROM (SELECT column_a, unnest(listed) AS column_b
    FROM (SELECT listed, unnest(listed) AS column_a FROM names))
LEFT JOIN (SELECT * FROM present one(id, column_a, a) JOIN present two(id, column_b, b) USING (id))
    USING (column_a, column_b)
GROUP BY column_a, column_b"""
