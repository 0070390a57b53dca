"""Exceptions raised by model training and scoring jobs."""


class TrainingError(ValueError):
    """The requested model cannot be trained on the given data."""


class UnusableModelError(ValueError):
    """The model required for scoring is missing, unfitted or corrupt."""
