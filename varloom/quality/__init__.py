"""Pre-run input validation and audits of how the annotation rules affect the data."""
