"""Raw schemas, scans, landed-payload ingestion and sinks."""
