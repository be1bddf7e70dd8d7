"""Text extraction, field extraction and analysis for staff-written fault reports."""
