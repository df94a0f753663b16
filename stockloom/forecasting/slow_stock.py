"""Slow-moving stock prediction: the risk that stock on hand has no sales in the next four weeks."""

from datetime import date

from pyspark.sql import DataFrame

from stockloom.forecasting.horizon import HORIZON_DAYS, horizon_end
from stockloom.forecasting.linear import fit_linear_predictor
from stockloom.functions.dates import days_since
from stockloom.functions.decimals import sum_or_zero
from stockloom.grains import ITEM, STOCK_KEY
from stockloom.operators.joins import lookup
from stockloom.operators.relational import aggregate, derive, project
from stockloom.sources.scratch import materialize
from stockloom.stock.ledger import IS_SALE, filter_valid_entries

_FEATURES = tuple(
    f"ln(1 + {measure})"
    for measure in (
        "qty_on_hand",
        "month_sales",
        "quarter_sales",
        "all_sales",
        "days_since_sale",
        "days_since_receipt",
        "days_stocked",
        "item_month_sales",
        "item_quarter_sales",
        "item_days_since_sale",
    )
)


def predict_slow_stock(
    item_ledger: DataFrame, cut_off: date, training_cut_offs: int = 3
) -> DataFrame:
    """Predict the probability that each stock key in stock at the cut-off goes unsold.

    A logistic regression is trained on earlier cut-offs, using the key's own sales and its item's
    sales across all locations. If no model can be fitted, sales are assumed to follow a Poisson
    process at the last quarter's rate.

    `training_cut_offs` limits the training set to the keys in stock at that many earlier
    cut-offs, four weeks apart. Features use the full ledger history up to each cut-off.
    """
    in_stock = _with_item_sales(
        materialize(_build_snapshots(item_ledger, cut_off, training_cut_offs))
    )
    predictor = fit_linear_predictor(
        in_stock.filter("periods_back > 0"),
        "binomial",
        label="unsold",
        features=_FEATURES,
    )
    return project(
        in_stock.filter("periods_back = 0"),
        *STOCK_KEY,
        "qty_on_hand",
        "unsold",
        risk=f"1 / (1 + exp(-{predictor}))" if predictor else "exp(-quarter_sales / 3)",
    )


def _build_snapshots(
    item_ledger: DataFrame, cut_off: date, training_cut_offs: int
) -> DataFrame:
    """Build feature snapshots of each stock key at the cut-off and `periods_back` before it."""
    entries = project(
        filter_valid_entries(item_ledger, last=horizon_end(cut_off)),
        *STOCK_KEY,
        "quantity",
        "day",
        sold=f"coalesce({IS_SALE} AND quantity < 0, false)",
        periods_back=f"explode(sequence(0, {training_cut_offs}))",
    )
    snapshots = aggregate(
        derive(
            entries, age=f"{days_since('day', cut_off)} - periods_back * {HORIZON_DAYS}"
        ),
        [*STOCK_KEY, "periods_back"],
        unsold=f"NOT any(sold AND age BETWEEN -{HORIZON_DAYS} AND -1)",
        qty_on_hand=sum_or_zero("if(age >= 0, quantity, NULL)"),
        month_sales="count_if(sold AND age BETWEEN 0 AND 27)",
        quarter_sales="count_if(sold AND age BETWEEN 0 AND 83)",
        all_sales="count_if(sold AND age >= 0)",
        days_since_sale="coalesce(min(age) FILTER (WHERE sold AND age >= 0), max(age))",
        days_since_receipt="min(age) FILTER (WHERE quantity > 0 AND age >= 0)",
        days_stocked="max(age)",
    )
    return snapshots.filter("days_stocked >= 0")


def _with_item_sales(snapshots: DataFrame) -> DataFrame:
    """Return in-stock keys with item-level sales features across all locations and variants."""
    join_keys = [*ITEM, "periods_back"]
    item_sales = aggregate(
        snapshots,
        join_keys,
        item_month_sales="sum(month_sales) / count(*)",
        item_quarter_sales="sum(quarter_sales) / count(*)",
        item_days_since_sale="min(days_since_sale)",
    )
    return lookup(snapshots.filter("qty_on_hand > 0"), item_sales, join_keys)
