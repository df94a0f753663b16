"""Sales: point-of-sale (POS) receipts, credit memos and sales documents.

On a POS line, quantity, net amount and cost are negative for a sale and positive for a refund.
All reports in this package invert the sign, so that sales are positive.
"""
