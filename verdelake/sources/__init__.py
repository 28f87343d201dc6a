"""Reading the raw extracts and writing or reading the star schema and CSV files."""
