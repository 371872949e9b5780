"""Data quality audits of the raw data: dropped, duplicate, late and mislabeled rows."""
