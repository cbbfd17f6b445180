"""Labels for user ratings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Minimum user rating for each published rating class, in descending order.
RATING_CLASSES = {
    "Excellent": Decimal("4.5"),
    "Good": Decimal("4.0"),
    "Average": Decimal("3.0"),
}
LOWEST_CLASS = "Poor"


def classify_ratings(rating: Column) -> Column:
    """Return the highest class whose threshold `rating` meets. Nulls get the lowest class."""
    cases = (
        when(rating >= lit(threshold), label)
        for label, threshold in RATING_CLASSES.items()
    )
    return coalesce(*cases, lit(LOWEST_CLASS))
