"""Jobs taking (spark, source_dir, **parameters) and returning a DataFrame, plus their DuckDB equivalents."""
