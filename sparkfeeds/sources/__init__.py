"""Feed sources: CSV export files and landed Parquet feed tables."""
