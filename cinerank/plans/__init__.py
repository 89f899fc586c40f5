"""Jobs of the form (spark, tables_dir) -> DataFrame over the rating tables."""
