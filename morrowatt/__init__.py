"""Day-ahead electricity demand forecasting for many grid areas, on Spark.

Two conventions apply throughout: ``TIMESTAMP_NTZ`` values are UTC regardless of the session time zone, and missing
numeric values are null, never NaN.
"""
