"""Sources: typed Parquet tables, delivered delimited files, and catalog declarations."""
