"""Reusable DataFrame operators, independent of any one job."""
