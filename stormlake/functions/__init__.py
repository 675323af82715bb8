"""Column expressions shared by the operators; all are built-in Spark functions."""

from stormlake.functions.keys import surrogate_key, key_text
from stormlake.functions.labels import (
    temp_category, humidity_category, wind_level, alert_type, severity,
    severity_score, season, drought_index, flood_risk,
)
from stormlake.functions.numeric import (
    exact_sum, exact_mean, rounded_sum, rounded_mean, double_text,
)
from stormlake.functions.dates import scrub_date_text, strict_date, trim_spaces, reading_time

__all__ = [
    "surrogate_key", "key_text",
    "temp_category", "humidity_category", "wind_level", "alert_type", "severity",
    "severity_score", "season", "drought_index", "flood_risk",
    "exact_sum", "exact_mean", "rounded_sum", "rounded_mean", "double_text",
    "scrub_date_text", "strict_date", "trim_spaces", "reading_time",
]
