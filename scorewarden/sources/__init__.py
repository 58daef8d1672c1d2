"""Readers for the lender's tables and CSV files, and writers for job outputs."""
