"""Readers for the bank's source tables, and storage for results and intermediate data."""
