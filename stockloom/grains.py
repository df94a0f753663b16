"""Key columns for each grain. Codes are not unique across companies, so keys include `company`."""

STORE = ("company", "store_no")
LOCATION = ("company", "location_code")
ITEM = ("company", "item_no")
VARIANT = ("company", "item_no", "variant_code")
STOCK_KEY = ("company", "location_code", "item_no", "variant_code")

# Hierarchy levels above an item, from coarsest to finest.
PRODUCT_HIERARCHY = ("division", "category", "subcategory")

# Keys of large tables start with their most selective column, because Spark sorts by a prefix of
# the first column and compares full rows only on a tie.
ENTRY = ("entry_no", "company")
DOCUMENT = ("document_no", "company")
TYPED_DOCUMENT = ("document_no", "company", "document_type")
ORDER_LINE = (*TYPED_DOCUMENT, "doc_family", "line_no")
RECEIPT = ("transaction_no", "company", "store_no", "terminal_no")
POS_LINE = (*RECEIPT, "line_no")
# The POS line key without the terminal, shared by a line and all of its candidate status rows.
POS_BUCKET_KEY = ("transaction_no", "company", "store_no", "line_no")
