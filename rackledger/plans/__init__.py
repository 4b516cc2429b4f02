"""End-to-end pipelines: cleaning, publishing, incremental telemetry merges, reports and dashboards."""
