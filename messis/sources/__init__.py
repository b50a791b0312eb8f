"""Readers, parsers and writers of the retailer's raw tables."""
