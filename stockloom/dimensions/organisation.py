"""Company, store and location dimensions. Extra master table columns are appended to each."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from stockloom.curated.extras import pack_extras, get_packed_columns, unpack_extras
from stockloom.functions.labels import flag_to_label, recode
from stockloom.functions.sql import is_in
from stockloom.grains import LOCATION, STORE
from stockloom.operators.keys import UNKNOWN_KEY, with_unknown_member
from stockloom.operators.relational import project

# Existing reports filter on this spelling.
UNKNOWN_LABEL = "UnKnown"


def dim_company(company: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Build the company dimension. Short names come from `aliases`, defaulting to the company name."""
    company = pack_extras(company, "company")
    companies = project(
        company,
        "company_key",
        "company",
        *get_packed_columns(company, "company"),
        display_name="unit_name",
        short_name=recode("company", aliases, otherwise="company"),
    )
    return unpack_extras(companies, "company")


def dim_store(store: DataFrame, company: DataFrame) -> DataFrame:
    """Build the store dimension, including an unknown member.

    A store with no match in the company master gets a null company, so no sales join to it.
    """
    store = pack_extras(store, "store")
    stores = project(
        store.join(project(company, "company", "company_key"), "company", "left"),
        "store_key",
        "company_key",
        "if(company_key IS NULL, NULL, company) AS company",
        "store_no",
        "unit_name AS store_name",
        "address",
        "city",
        "phone",
        "default_location",
        "store_type",
        *get_packed_columns(store, "store"),
        store_status=flag_to_label("closed", "CLOSED", "OPEN"),
    )
    unknown_member = {
        "store_key": UNKNOWN_KEY,
        "company_key": UNKNOWN_KEY,
        "store_name": UNKNOWN_LABEL,
        "store_type": "STORE",
        "store_status": "OPEN",
        **dict.fromkeys(get_packed_columns(stores, "store")),
    }
    return unpack_extras(
        with_unknown_member(stores, unknown_member, elsewhere=""), "store"
    )


def dim_store_location(store_location: DataFrame) -> DataFrame:
    """Build the many-to-many store-location bridge, including rows with no master record."""
    return project(store_location, *STORE, "location_code")


def dim_location(
    store_location: DataFrame,
    location: DataFrame,
    company: DataFrame,
    stores: DataFrame,
    excluded_keys: Collection[int] = (),
) -> DataFrame:
    """Build the location dimension: one row per store and known location, plus an unknown member.

    `stores` is the store dimension. A location linked to two stores has two rows, so fact joins
    fan out. Locations with no store are excluded.
    """
    joined = (
        dim_store_location(store_location)
        .join(pack_extras(location, "location"), list(LOCATION))
        .filter(f"NOT {is_in('location_key', excluded_keys)}")
        .join(project(company, "company", "company_key"), "company", "left")
        .join(project(stores, *STORE, "store_key"), list(STORE), "left")
    )
    surrogate_keys = ("location_key", "company_key", "store_key")
    locations = project(
        joined,
        *surrogate_keys,
        *STORE,
        "location_code",
        *get_packed_columns(joined, "location"),
        location_name="unit_name",
        in_transit=flag_to_label("use_as_in_transit", "YES", "NO"),
        is_layby="if(endswith(location_code, 'LBY'), 'YES', 'NO')",
        use_adcs=flag_to_label("use_adcs", "YES", "NO"),
        is_warehouse=flag_to_label("is_warehouse", "YES", "No"),
        location_status=flag_to_label("closed", "CLOSED", "OPEN"),
    )
    unknown_member = {
        **dict.fromkeys(surrogate_keys, UNKNOWN_KEY),
        "store_no": "",
        **dict.fromkeys(get_packed_columns(locations, "location")),
    }
    dimension = with_unknown_member(locations, unknown_member, elsewhere=UNKNOWN_LABEL)
    return unpack_extras(dimension, "location")
