"""Inputs and outputs: raw delivery tables, staging, written tables and CSV files."""
