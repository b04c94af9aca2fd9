"""Nearest-neighbor search for counties with similar unemployment rate histories."""

from pyspark.sql import DataFrame

from laborlake.operators.county_years import get_complete_histories
from laborlake.scaling.neighbors import find_nearest_neighbors
from laborlake.scaling.reuse import materialize
from laborlake.schemas import LAST_YEAR


def find_similar_counties(
    raw: DataFrame,
    k: int = 5,
    num_years: int = 10,
    last_year: int = LAST_YEAR,
    search_factor: float = 0.6,
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each county with a rate in all ``num_years`` years up to ``last_year``.

    Reported distances are always exact Euclidean distances. A ``search_factor`` of 1 makes the search exact
    too; the default is approximate, searching a fraction of the cells and rarely missing a true neighbor.
    """
    histories = materialize(
        get_complete_histories(raw, last_year - num_years + 1, last_year).toDF(
            "id", "vector"
        )
    )
    return find_nearest_neighbors(histories, k, search_factor).toDF(
        "fips", "place", "similar_fips", "distance"
    )
