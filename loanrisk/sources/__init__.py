"""Readers and writers for input files, stored tables, reports and scratch space."""
