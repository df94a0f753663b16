"""Tests for forecasting models: holdout accuracy, data leakage and very small inputs."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from stockloom.curated.tables import from_staging
from stockloom.forecasting import jobs
from stockloom.forecasting.item_demand import forecast_item_demand
from stockloom.operators.relational import project, union_by_name
from tests.support.compare import DuckDBReference
from tests.support.frames import sort_rows, collect_sorted
from tests.support.messy import make_messy_staging

SHARE_COLUMNS = [f"share_{period}" for period in range(1, 7)]


@pytest.fixture(scope="module")
def staging(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="module")
def expected(staging):
    return DuckDBReference(staging)


def to_sorted_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_sorted(df), columns=df.columns)


def test_store_forecasts_beat_seasonal_naive_baseline(spark, staging, expected):
    daily_sales = expected.query(
        """SELECT (company, store_no, day), -sum(coalesce(net_amount, 0))
           FROM dated_till_lines WHERE day IS NOT NULL GROUP BY company, store_no, day"""
    )
    sales = dict(daily_sales.fetchall())
    cut_off = jobs.BACKTEST_CUT_OFF
    stores = sorted({key[:2] for key in sales if key[2] <= cut_off})
    store_horizons = [(store, horizon) for store in stores for horizon in range(1, 29)]

    def get_sales(store, offset):
        return sales.get((*store, cut_off + timedelta(days=offset)), 0)

    result_pdf = to_sorted_pandas(jobs.forecast_store_sales(spark, staging))

    assert result_pdf.iloc[:, :4].values.tolist() == [
        [*store, cut_off + timedelta(days=horizon), get_sales(store, horizon)]
        for store, horizon in store_horizons
    ]
    actual = result_pdf.actual.astype(float)
    baseline = np.array(
        [
            float(get_sales(store, (horizon - 1) % 7 - 6))
            for store, horizon in store_horizons
        ]
    )
    assert ((result_pdf.forecast - actual) ** 2).mean() < (
        (baseline - actual) ** 2
    ).mean()
    assert result_pdf.forecast.between(result_pdf.lower, result_pdf.upper).all()
    assert 0.9 <= actual.between(result_pdf.lower, result_pdf.upper).mean() <= 0.99


def test_item_forecasts_beat_twelve_week_average(spark, staging, expected):
    baseline = expected.query("""SELECT company, item_no,
                  -sum(if(day BETWEEN '2024-04-18' AND '2024-05-15', quantity, 0)),
                  -sum(if(day BETWEEN '2024-05-16' AND '2024-06-12', quantity, 0)),
                  -sum(if(day BETWEEN '2024-02-22' AND '2024-05-15', quantity, 0)) / 3 AS average
           FROM dated_till_lines WHERE quantity < 0 AND item_no IS NOT NULL
           GROUP BY ALL HAVING average > 0""")
    baseline = sort_rows(baseline.fetchall())

    forecasts = collect_sorted(jobs.forecast_item_demand(spark, staging))

    def mean_absolute_error(rows):
        return np.mean([abs(float(actual) - forecast) for *_, actual, forecast in rows])

    assert [row[:4] for row in forecasts] == [row[:4] for row in baseline]
    assert mean_absolute_error(forecasts) < 0.9 * mean_absolute_error(baseline)


def test_slow_stock_risk_ranks_unsold_keys_first(spark, staging, expected):
    in_stock = expected.query("""SELECT company, location_code, item_no, variant_code,
                  sum(quantity) FILTER (day <= '2024-05-15') AS held,
                  count(*) FILTER (entry_type = 'Sale' AND quantity < 0
                                   AND day BETWEEN '2024-05-16' AND '2024-06-12') = 0
           FROM dated_ledger_entries WHERE whole_key GROUP BY ALL HAVING held > 0""")

    result_pdf = to_sorted_pandas(jobs.predict_slow_stock(spark, staging))

    assert list(result_pdf.drop(columns="risk").itertuples(False, None)) == sort_rows(
        in_stock.fetchall()
    )
    assert result_pdf.risk.between(0, 1).all()
    num_unsold = result_pdf.unsold.sum()
    num_sold = (~result_pdf.unsold).sum()
    concordant_pairs = (
        result_pdf.risk.rank()[result_pdf.unsold].sum()
        - num_unsold * (num_unsold + 1) / 2
    )
    assert concordant_pairs / (num_unsold * num_sold) >= 0.9
    assert result_pdf.risk.mean() == pytest.approx(result_pdf.unsold.mean(), abs=0.05)


def test_lifecycle_clusters_explain_most_of_the_variance(
    spark, large_spark, staging, expected
):
    curves = expected.query(
        """WITH sold AS (
               SELECT *, min(day) OVER (PARTITION BY company, item_no) AS launch,
                      (day - launch) // 28 AS period
               FROM dated_till_lines WHERE quantity < 0 AND item_no IS NOT NULL)
           SELECT company, item_no, period, sum(quantity) / sum(sum(quantity)) OVER item AS share
           FROM sold WHERE period < 6 AND launch <= '2023-12-28'
           GROUP BY company, item_no, period WINDOW item AS (PARTITION BY company, item_no)"""
    )
    expected_shares = curves.df().pivot(
        index=["company", "item_no"], columns="period", values="share"
    )

    result_pdf = to_sorted_pandas(jobs.cluster_item_lifecycles(spark, staging))

    assert list(zip(result_pdf.company, result_pdf.item_no, strict=True)) == list(
        expected_shares.index
    )
    np.testing.assert_allclose(result_pdf[SHARE_COLUMNS], expected_shares.fillna(0))
    residuals = result_pdf[SHARE_COLUMNS] - result_pdf.groupby("cluster_no")[
        SHARE_COLUMNS
    ].transform("mean")
    np.testing.assert_allclose(
        result_pdf.distance, np.linalg.norm(residuals, axis=1), atol=1e-9
    )
    assert set(result_pdf.cluster_no) == set(range(5))
    assert (result_pdf.distance**2).sum() <= 0.5 * result_pdf[SHARE_COLUMNS].var(
        ddof=0
    ).sum() * len(result_pdf)
    assert to_sorted_pandas(jobs.cluster_item_lifecycles(large_spark, staging)).equals(
        result_pdf
    )


@pytest.mark.parametrize(
    ("job", "table", "date_column", "outcome"),
    [
        (jobs.forecast_store_sales, "pos_sale", "sale_date", "actual"),
        (jobs.forecast_item_demand, "pos_sale", "sale_date", "actual_units"),
        (jobs.predict_slow_stock, "item_ledger", "posting_date", "unsold"),
    ],
)
def test_predictions_are_independent_of_future_rows_and_partitioning(
    spark, large_spark, data_dir, tmp_path, job, table, date_column, outcome
):
    full_staging = f"{data_dir}/sf0.01"
    loaded = DuckDBReference(full_staging).of(f"load_{table}")
    history = loaded.filter(f"{date_column} <= '{jobs.BACKTEST_CUT_OFF}'")
    history.write_parquet(str(tmp_path / f"{table}.parquet"))

    history_only_predictions = collect_sorted(
        job(large_spark, str(tmp_path)).drop(outcome)
    )

    assert history_only_predictions == collect_sorted(
        job(spark, full_staging).drop(outcome)
    )


def test_quantity_outlier_does_not_distort_other_forecasts(spark, staging):
    pos_sale_df = from_staging(spark, staging)["pos_sale"]
    # Synthetic sales line where a barcode was scanned as the quantity.
    outlier_df = project(
        spark.range(1),
        company="'C0'",
        item_no="'I1'",
        sale_date="'2024-03-01'",
        quantity="-6E12BD",
    )

    def compute_total_forecast(sales_df):
        forecasts_df = forecast_item_demand(sales_df, jobs.BACKTEST_CUT_OFF).where(
            "company != 'C0'"
        )
        return collect_sorted(forecasts_df, "sum(forecast_units)")[0][0]

    baseline = compute_total_forecast(pos_sale_df)
    assert compute_total_forecast(
        union_by_name([pos_sale_df, outlier_df])
    ) == pytest.approx(baseline, rel=0.02)


def test_model_trains_on_a_few_old_examples(spark, extracts, caplog):
    for period, units in enumerate([10, 20, 40]):
        extracts.sale(
            str(date(2021, 1, 6) + timedelta(weeks=4 * period)), units, item_no="old"
        )
    extracts.sale("2024-05-15", 3)
    (forecast,) = collect_sorted(
        jobs.forecast_item_demand(spark, extracts.deliver()), "forecast_units"
    )
    assert forecast != (3.0,)
    assert "no model" not in caplog.text


def test_single_sale_produces_fallback_predictions(spark, extracts, caplog):
    extracts.sale("2024-05-15", 3, net_amount=-70)
    extracts.movement("2024-05-15", 3)
    staging = extracts.deliver()

    assert collect_sorted(
        jobs.forecast_item_demand(spark, staging), "forecast_units"
    ) == [(3.0,)]
    assert collect_sorted(jobs.predict_slow_stock(spark, staging), "risk") == [(1.0,)]
    assert caplog.text.count("no model") == 2
    assert jobs.forecast_store_sales(spark, staging).count() == 28
    assert jobs.cluster_item_lifecycles(spark, staging).isEmpty()
    clustered_df = jobs.cluster_item_lifecycles(spark, staging, as_of=date(2025, 1, 1))
    assert collect_sorted(clustered_df, "share_1", "cluster_no", "distance") == [
        (1.0, 0, 0.0)
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.forecast_store_sales,
        jobs.forecast_item_demand,
        jobs.predict_slow_stock,
        jobs.cluster_item_lifecycles,
    ],
)
def test_messy_data_produces_finite_results(spark, tmp_path, job):
    result_pdf = to_sorted_pandas(job(spark, make_messy_staging(tmp_path, seed=4)))
    assert len(result_pdf) and result_pdf.notna().all(axis=None)
    assert np.isfinite(result_pdf.select_dtypes("float")).all(axis=None)
