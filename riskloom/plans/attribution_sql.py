"""DuckDB reference queries for the linear attribution jobs."""

from riskloom.plans.scoring_sql import INPUT_FEATURE_EXPR
from riskloom.plans.shared_sql import HAS_FINITE_MEASURES

_CONTRIBUTION_TERMS = f"""(
SELECT *, slope * (x - avg(x) OVER (PARTITION BY feature_name)) AS contribution
FROM (
    SELECT id, feature_name, feature_pos, scaler_mean, coalesce({INPUT_FEATURE_EXPR}, 0) AS x,
        coefficient / if(scaler_scale = 0, 1, scaler_scale) AS slope
    FROM patients JOIN served_model ON feature_name <> 'intercept' WHERE {HAS_FINITE_MEASURES}))"""

LINEAR_CONTRIBUTIONS = f"""
SELECT id, contributions, avg(log_odds) OVER () AS base_value, log_odds, top_feature
FROM (
    SELECT id, list(contribution ORDER BY feature_pos, feature_name) AS contributions,
        sum(slope * (x - scaler_mean)) + coalesce(
            (SELECT coefficient FROM served_model WHERE feature_name = 'intercept'), 0) AS log_odds,
        first(feature_name ORDER BY abs(contribution) DESC, feature_pos, feature_name)
            AS top_feature
    FROM {_CONTRIBUTION_TERMS} GROUP BY id)"""

LINEAR_FEATURE_RANKING = f"""
SELECT feature_name, avg(abs(contribution)) AS mean_abs_contribution,
    min(contribution) AS min_contribution, max(contribution) AS max_contribution,
    (row_number() OVER (ORDER BY mean_abs_contribution DESC, feature_name))::INT AS importance_rank
FROM {_CONTRIBUTION_TERMS} GROUP BY feature_name"""
