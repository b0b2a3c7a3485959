"""Jobs: each takes ``(spark, data_dir)`` (plus optional parameters), reads
the delivered tables under ``data_dir`` and returns a DataFrame."""
