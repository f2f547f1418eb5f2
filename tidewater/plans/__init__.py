"""The named batch jobs; each takes ``(spark, base)`` and returns a DataFrame."""
