"""Forum ingestion: convert API responses to messages, then clean, route and write them to a Parquet data lake."""
