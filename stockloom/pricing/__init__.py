"""Pricing: resolve the price list entry that applies to a variant on a given date."""
