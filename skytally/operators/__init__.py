"""``DataFrame -> DataFrame`` transforms: ingest, reports, forecasts, change feed."""
