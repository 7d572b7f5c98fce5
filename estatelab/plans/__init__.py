"""Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame."""
