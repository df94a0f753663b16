"""Dimension tables for companies, stores, locations, items, variants and dates."""
