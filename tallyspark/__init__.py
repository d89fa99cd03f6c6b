"""Spark-native marketing and sales analytics.

Landed ad-platform rows, point-of-sale (POS) order feeds and spreadsheet pages become typed, keyed golden
tables (null-preserving upserts in arrival order), and golden tables become KPI, attribution, refresh and
reconciliation reports. Every step is a DataFrame plan; nothing passes whole through the Spark driver.
"""

from tallyspark.config import BusinessRules, DEFAULT_RULES

__all__ = ["BusinessRules", "DEFAULT_RULES"]
