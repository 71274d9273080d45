"""Multi-step plans that read and write the candle table: loads, gap fills,
archive ingest, catch-up runs and report sets."""
