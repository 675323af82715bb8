"""stormlake: a PySpark lakehouse pipeline for hourly weather-station readings.

Landed CSV lines are ingested into a bronze layer (with a quarantine for
rejected lines), standardized and cleaned into a silver star schema, and
aggregated into gold marts for hourly conditions, precipitation risk, extreme
events, monthly climate and regional risk.  Every transformation is a lazy
DataFrame function built from Spark's own functions.
"""

__version__ = "0.1.0"
