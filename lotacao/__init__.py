"""Spark jobs for hospital capacity and utilisation data kept by entity and month.

The package reads landed statistical exports (raw bytes with path and landing
time), routes them by content, parses them into long form, aligns ten metrics
into one entity-by-month panel, flags incomplete months, derives ratios, rolls
the closed year up by measure kind, groups entities into named profiles and
serves the results as tables for SQL and dashboards.

Everything is expressed with DataFrames and built-in column functions, so the
work is partitioned and optimised by Spark.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
