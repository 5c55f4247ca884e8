"""Clinical domain logic: blood pressure levels, risk factors, risk rules and bands.

Conditions are SQL predicates on patient or request columns so that clinicians can review them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from riskloom.functions.numbers import clamp
from riskloom.functions.text import translate

# Blood pressure levels; each level's index is its ordinal code.
PRESSURE_LEVELS = (
    "Normal",
    "Elevated",
    "Hypertension Stage 1",
    "Hypertension Stage 2",
    "Hypertensive Crisis",
)
UNKNOWN_PRESSURE = "Unknown"
RISK_LEVELS = ("Low", "Moderate", "High")
AGE_BANDS = ("< 30", "30-40", "41-50", "51-60", "> 60")

# Default values that the rules use for missing answers.
PESSIMISTIC_DEFAULTS = {
    "age_years": 0.0,
    "cholesterol": 3.0,
    "gluc": 3.0,
    "bmi": 30.0,
    "smoke": 1.0,
    "alco": 1.0,
    "active": 0.0,
    "ap_hi": 140.0,
    "ap_lo": 90.0,
}

RISK_FACTORS = (
    "cholesterol > 1",
    "gluc > 1",
    "smoke = 1",
    "bmi >= 25",
    "alco = 1",
    "active = 0",
    "bp_category != 'Normal'",
)

# A level applies if any of its conditions matches. High takes precedence over Moderate.
HIGH_RISK = (
    "age_years >= 65 AND risk_factors_count >= 1",
    "age_years >= 45 AND risk_factors_count >= 3",
    "ap_hi >= 140 OR ap_lo >= 90",
    "(cholesterol = 3 OR gluc = 3 OR bmi >= 35) AND risk_factors_count >= 2",
    "smoke = 1 AND risk_factors_count >= 3",
)
MODERATE_RISK = (
    "(age_years >= 45 OR ap_hi >= 120) AND risk_factors_count >= 1",
    "age_years >= 20 AND risk_factors_count >= 3",
    "ap_hi >= 130 OR ap_lo >= 80",
    "cholesterol = 2 OR gluc = 2",
    "bmi >= 25 AND bmi < 35",
    "alco = 1 OR active = 0",
)

# Allowed range of the reported probability for each risk level.
LEVEL_RANGES = {"Low": (0.0, 0.29), "Moderate": (0.3, 0.69), "High": (0.7, 1.0)}

# Patient profiles from the legacy service, mapped to their probability overrides.
LEGACY_PROFILES = {
    """age_years < 30 AND cholesterol = 1 AND gluc = 1 AND bmi < 25
       AND smoke = 0 AND alco = 0 AND bp_category = 'Normal'""": 0.2,
    """age_years >= 30 AND age_years < 55 AND cholesterol <= 2 AND gluc <= 2 AND bmi < 30
       AND smoke IN (0, 1) AND alco = 1 - smoke AND bp_category IN ('Normal', 'Elevated')""": 0.45,
    """age_years >= 55 AND age_years < 65 AND cholesterol <= 2 AND gluc = 1 AND bmi < 28
       AND smoke = 0 AND alco = 0 AND active = 1 AND bp_category IN ('Normal', 'Elevated')""": 0.5,
}


def _any_of(conditions: Iterable[str]) -> Column:
    return expr(" OR ".join(f"({condition})" for condition in conditions))


def encode_pressure_level(
    level_col: str, default: int | None = None, levels: Sequence[str] = PRESSURE_LEVELS
) -> Column:
    """Ordinal-encode a blood pressure level column, mapping unknown values to ``default``."""
    code = translate(col(level_col), {name: code for code, name in enumerate(levels)})
    return coalesce(code, lit(default))


def risk_factors_count() -> Column:
    return expr(" + ".join(f"int({factor})" for factor in RISK_FACTORS))


def risk_level() -> Column:
    is_high = _any_of(HIGH_RISK)
    is_moderate = _any_of(MODERATE_RISK)
    return when(is_high, "High").when(is_moderate, "Moderate").otherwise("Low")


def adjust_probability_to_level(probability: Column, level: Column) -> Column:
    """Clamp a model's probability to the range of the rule-based risk level."""
    return translate(
        level, {name: clamp(probability, *r) for name, r in LEVEL_RANGES.items()}
    )


def predict_label(probability: Column, level: Column, threshold: float) -> Column:
    """Predict 1 for High and 0 for Low. For Moderate, apply ``threshold`` to the probability."""
    model_label = (probability >= threshold).cast("int")
    return translate(level, {"Low": 0, "Moderate": model_label, "High": 1})


def profile_probability() -> Column:
    """Return the probability override of the matching legacy profile, or null if none matches."""
    return coalesce(
        *(when(expr(cond), value) for cond, value in LEGACY_PROFILES.items())
    )


def probability_band(probability: Column) -> Column:
    return (
        when(probability < 0.3, "Low")
        .when(probability < 0.6, "Moderate")
        .otherwise("High")
    )


def age_band(age_years: Column) -> Column:
    """Bucket an age into its reporting band. Null ages fall in the youngest band."""
    youngest, thirties, forties, fifties, oldest = AGE_BANDS
    return (
        when(age_years > 60, oldest)
        .when(age_years > 50, fifties)
        .when(age_years > 40, forties)
        .when(age_years >= 30, thirties)
        .otherwise(youngest)
    )
