"""Credit memo fact table."""

from pyspark.sql import DataFrame

from stockloom.curated.extras import pack_extras, get_packed_columns, unpack_extras
from stockloom.functions.dates import parse_date
from stockloom.grains import DOCUMENT
from stockloom.operators.joins import lookup
from stockloom.operators.relational import project, union_by_name


def credit_memo_fact(
    headers: DataFrame, lines: DataFrame, stores: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return `credit_memo_lines`, plus one row with null line columns per memo that has no lines.

    The two sets are computed separately, because an outer join from the headers could not split
    the skewed partition of a memo with many lines. Extra line and header columns come last.
    """
    documents_with_lines = project(lines, *DOCUMENT).distinct()
    empty_memos = _select_header_details(headers).join(
        documents_with_lines, list(DOCUMENT), "left_anti"
    )
    fact = union_by_name(
        [credit_memo_lines(headers, lines, stores, locations), empty_memos]
    )
    return unpack_extras(fact, "line", "header")


def credit_memo_lines(
    headers: DataFrame, lines: DataFrame, stores: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich credit memo lines with the customer and dates from their header.

    A blank location falls back to the default location of the line's store. The join fans out to
    one row per match of that default location in the location dimension.
    """
    store_defaults = project(
        stores, "company", "default_location", store_code="store_no"
    )
    location_lookup = project(
        locations,
        "company",
        default_location="location_code",
        store_location="location_code",
    )
    enriched = (
        lookup(
            pack_extras(lines, "line"),
            _select_header_details(headers),
            DOCUMENT,
            "inner",
        )
        .join(store_defaults, ["company", "store_code"], "left")
        .join(location_lookup, ["company", "default_location"], "left")
    )
    return project(
        enriched,
        "company",
        "document_no",
        "party_no",
        "posting_date",
        "due_date",
        "if(location_code = '', store_location, location_code) AS location_code",
        "line_no",
        "line_type",
        "item_no",
        "variant_code",
        "store_code",
        "quantity",
        "unit_cost",
        "unit_price",
        "amount",
        *get_packed_columns(enriched, "line", "header"),
    )


def _select_header_details(headers: DataFrame) -> DataFrame:
    headers = pack_extras(headers, "header")
    return project(
        headers,
        *DOCUMENT,
        *get_packed_columns(headers, "header"),
        "party_no",
        posting_date=parse_date("posting_date"),
        due_date=parse_date("due_date"),
    )
