"""Predictive models trained on warehouse data."""

from datetime import date

# By default, models train on data before this date and predict from this date onward.
DEFAULT_CUTOFF = date(2024, 1, 1)
