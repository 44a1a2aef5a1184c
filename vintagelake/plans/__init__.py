"""ETL jobs that load source data through the raw, bronze, silver and gold layers."""
