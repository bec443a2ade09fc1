"""Labels for scores from 0 to 100."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from lanecast.functions.numeric import exceeds_threshold, meets_threshold

LOW, MEDIUM, HIGH = "Low", "Medium", "High"

# Inclusive upper bounds of the Low and Medium bands.
DELIVERY_BANDS = (33, 66)
EXPOSURE_BANDS = (40, 70)
# Inclusive lower bounds of the dashboard's Medium and High colours.
TONE_THRESHOLDS = (38, 66)


def risk_level(score: Column, bands: tuple[float, float] = DELIVERY_BANDS) -> Column:
    """Return the risk band of a score. A score on a boundary falls in the lower band."""
    low_max, medium_max = bands
    return (
        when(exceeds_threshold(score, medium_max), HIGH)
        .when(exceeds_threshold(score, low_max), MEDIUM)
        .when(score.isNotNull(), LOW)
    )


def tone(score: Column) -> Column:
    """Return a score's dashboard colour band. A score on a boundary falls in the higher band."""
    medium, high = TONE_THRESHOLDS
    return (
        when(meets_threshold(score, high), HIGH)
        .when(meets_threshold(score, medium), MEDIUM)
        .otherwise(LOW)
    )
