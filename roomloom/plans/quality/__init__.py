"""Data quality audits that report what the export silently modifies, drops or duplicates."""
