"""Writers for sorted CSV files, published reports, exports and Parquet tables."""
