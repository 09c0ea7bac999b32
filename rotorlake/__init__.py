"""Wind-turbine telemetry on Spark: ingestion, corrections, dashboards and health models."""
