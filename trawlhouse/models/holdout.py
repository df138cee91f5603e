"""Train/test split by year for the predictive models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import pmod

HOLD_OUT_EVERY = 4


def is_training_year() -> Column:
    """Return true for three years in four. Whole years are held out because fish from one haul are correlated."""
    return pmod("startyear", HOLD_OUT_EVERY) != 0
