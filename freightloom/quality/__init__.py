"""Data quality checks for the raw tables and an audit trail of changes made by cleaning."""
