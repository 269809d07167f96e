"""Readers and writers of the lake: the raw zone, the processed table and results."""
