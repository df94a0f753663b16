"""Data quality: pre-merge validation, quarantine tables and post-load audits."""
