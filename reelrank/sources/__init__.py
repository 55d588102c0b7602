"""Sources: tab-separated dump files, raw dump lines and Parquet tables."""
