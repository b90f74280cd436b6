"""End-to-end jobs with the signature (spark, data_dir) -> DataFrame."""
