"""Data quality checks on source data, and reconciliation between warehouse layers."""
