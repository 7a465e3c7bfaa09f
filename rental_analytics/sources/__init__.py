"""Reading and writing: typed table scans, feed reduction, dump files,
ingest with quarantine, and table layouts on Parquet."""
