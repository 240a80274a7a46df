"""Writers: lake Parquet, catalog tables and guarded appends."""
