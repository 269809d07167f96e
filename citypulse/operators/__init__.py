"""DataFrame operators: ingest, refine, analytics, anomalies, monitoring, alarms."""
