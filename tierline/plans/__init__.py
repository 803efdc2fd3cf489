"""Runnable jobs and reports, each ``(spark, root, **params) -> DataFrame``."""
