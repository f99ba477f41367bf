"""corescope: Spark jobs for mobile-core (5G) telemetry.

The library turns the raw message bus of a 5G core site (container metrics,
subscriber sessions, network-function logs, syslog, IP flows and GTP tunnel
records) into typed tables, and answers the operational questions asked of
them: threshold and service-level alarms, fault grouping and root cause,
quality of experience, capacity, anomaly detection, and the feature and model
workflow that trains a degraded-service classifier.

Every job is a function from DataFrames to DataFrames; the ``plans`` package
wires them to tables stored as Parquet under one folder.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
