"""Readers for the shop's tables and raw files, and storage for job outputs."""
