"""Time-based train/test split for the predictive models."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col

FIRST_SCORED_YEAR = 2009


def is_training_date(first_scored_year: int) -> Column:
    """Return whether ``dep_date`` is before ``first_scored_year``."""
    return col("dep_date") < datetime.date(first_scored_year, 1, 1)
