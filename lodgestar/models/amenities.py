"""Ridge regression estimating each amenity's effect on revenue per room, controlling for the others."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.operators.joins import salted_join
from lodgestar.operators.numbering import add_row_numbers
from lodgestar.session import materialize, spool
from lodgestar.sources.files import to_json

RELATIVE_RESIDUAL = 1e-13


def fit_amenity_effects(hotels: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Return the coefficient and hotel count for each amenity id and for the ``intercept``.

    ``hotels`` must have ``property_id``, ``revenue``, ``room_total`` and ``amenity_ids``; hotels without rooms
    are excluded. ``penalty`` is the L2 regularization strength and does not apply to the intercept. Each solver
    iteration is one pass over the hotels that collects one value per term; the Gram matrix is never built.
    """
    hotel_terms_df = hotels.filter("room_total > 0").selectExpr(
        "property_id",
        "double(revenue) / room_total AS target",
        "explode(array_prepend(cast(amenity_ids AS array<string>), 'intercept')) AS term",
    )
    hotel_terms_df = spool(hotel_terms_df)
    totals_df = hotel_terms_df.groupBy("term").agg(
        F.count("*").alias("hotel_count"), F.sum("target").alias("total")
    )
    terms_df = spool(add_row_numbers(totals_df, ["term"], "place", first=0))
    indexed_df = salted_join(
        hotel_terms_df,
        terms_df.select("term", "place"),
        "term",
        spread_by="property_id",
    )
    features_df = materialize(
        indexed_df.groupBy("property_id").agg(F.collect_list("place").alias("places"))
    )

    term_stats = terms_df.selectExpr(
        "place", "total", "hotel_count", "term <> 'intercept'"
    ).collect()
    _, target_sums, counts, is_amenity = (
        np.array(sorted(term_stats), float).reshape(-1, 4).T
    )

    def apply_normal_matrix(vector: np.ndarray) -> np.ndarray:
        weights = _to_array_literal(vector)
        predicted = F.aggregate(
            "places", F.lit(0.0), lambda acc, index: acc + weights[index]
        )
        exploded_df = features_df.select("places", predicted.alias("predicted")).select(
            "*", F.explode("places")
        )
        term_sums = exploded_df.groupBy("col").sum("predicted").collect()
        return np.array(sorted(term_sums))[:, 1] + penalty * is_amenity * vector

    coefficients = _solve_conjugate_gradient(
        apply_normal_matrix, target_sums, counts + penalty * is_amenity
    )
    return terms_df.select(
        "term",
        _to_array_literal(coefficients)[F.col("place")].alias("coefficient"),
        "hotel_count",
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system from its matrix-vector product, with ``diagonal`` as Jacobi preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    while error > RELATIVE_RESIDUAL**2 * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution


def _to_array_literal(vector: np.ndarray) -> Column:
    return F.from_json(F.lit(to_json(vector.tolist())), "array<double>")
