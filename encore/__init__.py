"""encore: incremental ingestion, enrichment and analytics of music listening data on Spark."""
