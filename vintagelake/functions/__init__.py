"""Column-level expressions for text formats, version timestamps, series codes, URLs and JSON."""
