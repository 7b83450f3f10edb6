"""The two multi-job pipelines: the daily ingest and the warehouse build."""
