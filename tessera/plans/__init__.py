"""Jobs bound to a folder of Parquet tables; each takes (spark, folder) and returns a DataFrame."""
