"""Incident-report analytics on Spark.

The package turns located incident reports -- a history export and the JSON
messages a producer publishes to a topic -- into typed tables, event-time
threat alerts, dashboard snapshots, map layers and data-quality reports.
Every operator is a DataFrame-to-DataFrame function built from Spark SQL
expressions, so the same code serves batch jobs over a landed topic and
Structured Streaming jobs over a live one.
"""

__all__ = ["model", "session"]
