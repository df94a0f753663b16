"""Price elasticity of weekly unit sales."""

from pyspark.sql import DataFrame

from stockloom.functions.dates import week_start
from stockloom.grains import ITEM
from stockloom.operators.relational import aggregate, derive, project
from stockloom.sales.till import units_sold

# Minimum variation in log price; below this, the regression slope would be noise.
_MIN_PRICE_VARIATION = 1e-6


def price_elasticity(pos_sale: DataFrame, item: DataFrame) -> DataFrame:
    """Compute the least-squares slope of log weekly units on log price for each division.

    Each item has its own intercept (fixed effect), so only within-item price changes contribute.
    The slope is the ratio of the items' summed covariances to their summed price variances, both
    weighted by number of weeks.
    """
    lines = derive(units_sold(pos_sale.filter("price > 0")), week=week_start("day"))
    weekly_sales = project(
        aggregate(
            lines, [*ITEM, "week"], units="sum(units)", revenue="sum(units * price)"
        ),
        *ITEM,
        log_units="ln(units)",
        log_price="ln(CAST(revenue AS double) / CAST(units AS double))",
    )
    item_stats = aggregate(
        weekly_sales,
        ITEM,
        weeks="count(*)",
        price_variation="var_pop(log_price) * count(*)",
        covariation="covar_pop(log_price, log_units) * count(*)",
    )
    return aggregate(
        item_stats.join(project(item, *ITEM, "division"), list(ITEM)),
        ["division"],
        item_count="count(*)",
        observations="sum(weeks)",
        elasticity=f"""CASE WHEN sum(price_variation) >= {_MIN_PRICE_VARIATION}
                            THEN sum(covariation) / sum(price_variation) END""",
    )
