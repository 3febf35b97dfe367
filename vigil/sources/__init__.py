"""Readers for the raw landed tables and the stored fact tables."""
