"""Fit, persist and apply loan default and migration models."""
