"""Groups of items whose sales rise and fade alike after launch."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from stockloom.functions.dates import days_since
from stockloom.functions.decimals import sum_or_zero
from stockloom.functions.sql import comma_separated, literal, over
from stockloom.grains import ITEM
from stockloom.operators.relational import aggregate, derive, project
from stockloom.parallel import parallel_map
from stockloom.sales.till import units_sold
from stockloom.sources.scratch import materialize

_PERIOD_DAYS = 28
_SHARE_COLUMNS = tuple(f"share_{period}" for period in range(1, 7))

_SEEDS = (1, 2, 3)
# Partial sums arrive in any order, which moves the last bits of a mean between runs.
_DECIMAL_PLACES = 11


def build_launch_curves(pos_sale: DataFrame, as_of: date) -> DataFrame:
    """Each item's shares of units over the six four-week periods from its first sale.

    Items whose sixth period has not ended by `as_of` are left out.
    """
    length = _PERIOD_DAYS * len(_SHARE_COLUMNS)
    days = aggregate(units_sold(pos_sale), [*ITEM, "day"], units="sum(units)")
    launched = derive(days, launch=f"min(day) {over(ITEM)}")
    early = launched.filter(
        f"datediff(day, launch) < {length} AND {days_since('launch', as_of)} >= {length - 1}"
    )

    def share(period: int) -> str:
        units = sum_or_zero(
            f"if(datediff(day, launch) div {_PERIOD_DAYS} = {period}, units, 0)"
        )
        # Whole ten-thousandths divide exactly, so proportional sales give identical shares.
        return f"double({units} * 10000) / double({sum_or_zero('units')} * 10000)"

    return aggregate(
        early,
        ITEM,
        **{name: share(period) for period, name in enumerate(_SHARE_COLUMNS)},
    )


def cluster_item_lifecycles(
    pos_sale: DataFrame, as_of: date, clusters: int = 5, partitions: int = 16
) -> DataFrame:
    """The `launch_curves` with their k-means cluster and their distance from its mean.

    Seeding samples each partition. So that reruns agree on any cluster, the curves are dealt by
    their key into a fixed number of `partitions`.
    """
    curves = materialize(build_launch_curves(pos_sale, as_of))
    count = curves.count()
    if not count:
        return derive(curves, cluster_no="0", distance="0D")
    laid_out = curves.repartition(partitions, *ITEM).sortWithinPartitions(*ITEM)
    gaps = f"array({comma_separated(map(_squared_distance, _fit_centres(laid_out, count, clusters)))})"
    nearest = "int(array_position(gaps, array_min(gaps))) - 1"
    assigned = derive(curves, gaps=gaps, cluster_no=nearest)
    means = aggregate(
        assigned, ["cluster_no"], **{name: f"avg({name})" for name in _SHARE_COLUMNS}
    )
    to_own_mean = " ".join(
        f"WHEN {number} THEN {_squared_distance(mean)}"
        for number, *mean in means.collect()
    )
    return derive(
        assigned.drop("gaps"), distance=f"sqrt(CASE cluster_no {to_own_mean} END)"
    )


def _fit_centres(curves: DataFrame, count: int, clusters: int) -> list[list[float]]:
    """The centres of the best of several runs, since a single run can settle poorly."""
    shares = project(curves, shares=f"array({comma_separated(_SHARE_COLUMNS)})")
    points = shares.select(array_to_vector("shares").alias("features"))

    def fit(seed: int) -> KMeansModel:
        # Unlike the block solver, the row solver copes with fewer distinct curves than clusters.
        return KMeans(k=clusters, seed=seed, tol=1e-3, solver="row").fit(points)

    models = parallel_map(curves.sparkSession, fit, _SEEDS)
    best = min(
        models,
        key=lambda model: round(model.summary.trainingCost / count, _DECIMAL_PLACES),
    )
    return [centre.tolist() for centre in best.clusterCenters()]


def _squared_distance(point: list[float]) -> str:
    return " + ".join(
        f"pow({name} - {literal(round(coordinate, _DECIMAL_PLACES))}, 2)"
        for name, coordinate in zip(_SHARE_COLUMNS, point, strict=True)
    )
