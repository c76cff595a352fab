"""Storage layer: table definitions, the Parquet warehouse and history file readers."""
