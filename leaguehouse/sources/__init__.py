"""Readers of the landed inputs and the stored layers, and the writers of the raw logs."""
