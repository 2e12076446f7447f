"""Stress testing for scored loans: one-off shocks, quarterly paths and reverse stress tests."""
