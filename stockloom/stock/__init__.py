"""Stock metrics: on-hand, committed and inbound quantities, valuation and movement history.

Most results have one row per stock key: company, location, item and variant.
"""
