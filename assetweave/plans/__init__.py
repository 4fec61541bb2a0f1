"""Composite jobs: the register frames of one folder and the multi-step runs."""
