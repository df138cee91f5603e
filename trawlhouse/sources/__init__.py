"""Readers for downloaded source data: survey XML, reference registers, listings and API responses."""
