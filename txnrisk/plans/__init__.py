"""Jobs over the source tables: each takes (spark, data_dir) and returns a DataFrame."""
