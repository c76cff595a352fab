"""Lazy ``DataFrame -> DataFrame`` transformations that do not read from storage or trigger Spark jobs."""
