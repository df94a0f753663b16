"""Conformed dimensions shared by all marts in a run."""

from calendar import MONDAY
from collections import ChainMap
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockloom.curated.tables import Tables
from stockloom.dimensions import organisation, products
from stockloom.functions.sql import comma_separated
from stockloom.grains import LOCATION, STORE
from stockloom.operators.relational import project
from stockloom.parallel import locked_cached_property, run_concurrently
from stockloom.settings import COMPANY_ALIASES, REPORTING_DATE
from stockloom.sources.scratch import materialize


@dataclass
class Dimensions:
    """Dimensions built lazily from curated tables as of a reporting date.

    Marts built from these dimensions share that date and start their weeks on `first_weekday`.

    The store and location lookups are small and joined to nearly every fact table. Materializing
    them gives Spark accurate size statistics, so it can broadcast them instead of shuffling facts.
    """

    tables: Tables
    as_of: date = REPORTING_DATE
    company_aliases: Mapping[str, str] = field(default_factory=COMPANY_ALIASES.copy)
    excluded_location_keys: Collection[int] = ()
    first_weekday: int = MONDAY

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self.tables["company"].sparkSession

    @locked_cached_property
    def companies(self) -> DataFrame:
        """The company dimension."""
        return organisation.dim_company(self.tables["company"], self.company_aliases)

    @locked_cached_property
    def stores(self) -> DataFrame:
        """The store dimension."""
        return organisation.dim_store(self.tables["store"], self.tables["company"])

    @locked_cached_property
    def locations(self) -> DataFrame:
        """The location dimension."""
        return self._locations(self.tables["company"], self.stores)

    @locked_cached_property
    def store_lookup(self) -> DataFrame:
        """The store lookup for fact joins. Its `store_key` only joins to `location_lookup`."""
        _, stores_df = self._unnumbered
        return materialize(project(stores_df, "store_key", *STORE, "default_location"))

    @locked_cached_property
    def location_lookup(self) -> DataFrame:
        """The location lookup for fact joins, with one row per row of `locations`."""
        columns = ("location_key", "store_key", *LOCATION, "location_name")
        return materialize(project(self._locations(*self._unnumbered), *columns))

    @property
    def places(self) -> list[DataFrame]:
        """The store and location lookups, built concurrently."""
        return run_concurrently(
            self.spark, lambda: self.store_lookup, lambda: self.location_lookup
        )

    def narrowed_to(self, overrides: Tables) -> "Dimensions":
        """Return a copy over subsets of fact or product tables, reusing settings and lookups."""
        filtered_dims = replace(self, tables=ChainMap(dict(overrides), self.tables))
        filtered_dims.store_lookup, filtered_dims.location_lookup = self.places
        return filtered_dims

    @locked_cached_property
    def items(self) -> DataFrame:
        """The item dimension."""
        return products.dim_item(self.tables["item"])

    @locked_cached_property
    def variants(self) -> DataFrame:
        """The variant dimension."""
        return products.dim_item_variant(
            self.tables["item_variant"], self.tables["sales_price"], self.as_of
        )

    @locked_cached_property
    def _unnumbered(self) -> tuple[DataFrame, DataFrame]:
        """The company table and store dimension, with natural keys in place of surrogate keys.

        Generating surrogate keys from staging takes several shuffles, which Spark prunes if unused.
        """
        company_df = project(self.tables["company"], "company", company_key="company")
        natural_key_expr = f"to_json(array({comma_separated(STORE)})) AS store_key"
        store_df = project(
            self.tables["store"], natural_key_expr, "* EXCEPT (store_key)"
        )
        return company_df, organisation.dim_store(store_df, company_df)

    def _locations(self, company_df: DataFrame, stores_df: DataFrame) -> DataFrame:
        store_location_df = self.tables["store_location"]
        location_df = self.tables["location"]
        return organisation.dim_location(
            store_location_df,
            location_df,
            company_df,
            stores_df,
            self.excluded_location_keys,
        )
