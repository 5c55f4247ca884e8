"""Patient-facing messages and labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    expr,
    lit,
    rtrim,
    struct,
    when,
)

from riskloom.functions.clinical import UNKNOWN_PRESSURE
from riskloom.functions.numbers import parse_leading_integer
from riskloom.functions.text import format_plain_number, translate

REASON_PREFIX = "Based on your input data, including"
ADVICE_PREFIX = "Consider the following actions:"

# Current messages: the reason suffix and advice for each risk level.
REASON_SUFFIXES = {
    "Low": "and other factors, you have a low risk.",
    "Moderate": "and other health indicators, you have a moderate risk.",
    "High": "cholesterol level, and other risk factors, you have a high risk.",
}
ADVICE = {
    "Low": "Continue maintaining a healthy lifestyle with regular exercise and a balanced diet.",
    "Moderate": (
        "Schedule a check-up with your doctor, consider lifestyle modifications, "
        "and monitor your blood pressure regularly."
    ),
    "High": (
        "Consult with a healthcare professional as soon as possible, follow a heart-healthy diet, "
        "exercise regularly, and consider medication if prescribed."
    ),
}

# Legacy itemised messages for Low risk. Each good habit is a (condition, phrase) pair.
HABITS_PREFIX = "You have good habits, such as"
HABITS_ADVICE = "Keep up the good habits, monitor your health regularly, and enroll in health exams regularly."
GOOD_HABITS = (
    ("smoke = 0", "not smoking"),
    ("alco = 0", "limiting alcohol consumption"),
    ("active = 1", "being physically active"),
    ("bp_category = 'Normal'", "maintaining normal blood pressure"),
    ("cholesterol = 1", "having normal cholesterol levels"),
    ("gluc = 1", "having normal glucose levels"),
)

# Legacy itemised messages for Moderate and High risk, as (condition, phrase, action) tuples.
CONCERNS = (
    (
        "bp_category IN ('Hypertension Stage 1', 'Hypertension Stage 2')",
        "high blood pressure",
        "monitor and manage your blood pressure",
    ),
    ("cholesterol > 1", "elevated cholesterol levels", "reduce cholesterol intake"),
    ("gluc > 1", "high glucose levels", "monitor your glucose levels"),
    ("smoke = 1", "smoking habits", "consider quitting smoking"),
    ("alco = 1", "alcohol consumption", "limit alcohol intake"),
    ("active = 0", "lack of physical activity", "increase physical activity"),
)

# Labels for the three-point cholesterol and glucose scale.
SCALE_LABELS = {1: "Normal", 2: "Above Normal", 3: "Well Above Normal"}


def level_reason(level: Column, age_years: Column, bp_category: Column) -> Column:
    return concat(
        lit(f"{REASON_PREFIX} your age ("),
        format_plain_number(coalesce(age_years, lit(0.0))),
        lit("), blood pressure ("),
        coalesce(bp_category, lit(UNKNOWN_PRESSURE)),
        lit("), "),
        translate(level, REASON_SUFFIXES),
    )


def level_advice(level: Column) -> Column:
    return translate(
        level, {name: f"{ADVICE_PREFIX} {text}" for name, text in ADVICE.items()}
    )


def _matching_phrases(rules: Iterable[tuple[str, str]]) -> Column:
    return array_compact(array(*(when(expr(cond), phrase) for cond, phrase in rules)))


def findings() -> Column:
    """Build a struct of the ``habits``, ``concerns`` and ``actions`` matching a row's answers."""
    return struct(
        _matching_phrases(GOOD_HABITS).alias("habits"),
        _matching_phrases((cond, phrase) for cond, phrase, _ in CONCERNS).alias(
            "concerns"
        ),
        _matching_phrases((cond, action) for cond, _, action in CONCERNS).alias(
            "actions"
        ),
    )


def _join_phrases(prefix: Column, phrases: Column) -> Column:
    return rtrim(concat(prefix, lit(" "), array_join(phrases, ", ")))


def itemised_phrases(level: Column, findings_col: Column) -> Column:
    return when(level == "Low", findings_col["habits"]).otherwise(
        findings_col["concerns"]
    )


def itemised_reason(level: Column, findings_col: Column) -> Column:
    prefix = when(level == "Low", HABITS_PREFIX).otherwise(REASON_PREFIX)
    return _join_phrases(prefix, itemised_phrases(level, findings_col))


def itemised_advice(level: Column, findings_col: Column) -> Column:
    actions = _join_phrases(lit(ADVICE_PREFIX), findings_col["actions"])
    return when(level == "Low", HABITS_ADVICE).otherwise(actions)


def choice_label(answer: Column, if_one: str, otherwise: str) -> Column:
    """Map a binary answer stored as a string to its label, preserving nulls."""
    return when(answer == "1", if_one).when(answer.isNotNull(), otherwise)


def scale_label(answer: Column) -> Column:
    """Map a scale value to its label. Unrecognised values are returned unchanged."""
    return coalesce(translate(parse_leading_integer(answer), SCALE_LABELS), answer)
