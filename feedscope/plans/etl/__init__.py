"""ETL jobs for validated logs, per-user tables and the daily slice report."""
