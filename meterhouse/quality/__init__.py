"""Data quality checks and reconciliations that report rows a load would drop and problems in stored tables."""
