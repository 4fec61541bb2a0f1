"""Readers for the landed register tables and their exported side formats."""
