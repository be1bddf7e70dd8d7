"""Build, validate and query the sales star schema."""
