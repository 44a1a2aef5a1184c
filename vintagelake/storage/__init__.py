"""Storage layer: the lake layout and Parquet tables with atomic commits."""
