"""Classifiers, hyperparameter tuning, explainability and model persistence."""
