"""Ridge regression on categorical factors.

The target is modelled as its overall mean plus one effect for each factor's level. The effects
minimise the sum of squared errors plus a penalty times the sum of squared effects. Records are
first aggregated into cells, one per combination of levels, and the model is fitted on those.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from schoolrun.operators.windows import add_up
from schoolrun.scratch import broadcast_if_small, is_small, materialize

_LEVEL_KEYS = ["factor", "level"]
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 2_000


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model: the overall ``mean`` and a table of ``factor``, ``level`` and ``effect``."""

    factors: Sequence[str]
    mean: float
    table: DataFrame

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's prediction as ``output_col``. Unseen levels have an effect of zero."""
        joined = df
        for factor in self.factors:
            effects = self.table.filter(col("factor") == factor).select(
                "level", "effect"
            )
            effects = broadcast_if_small(effects.toDF(factor, f"_of_{factor}"))
            joined = joined.join(effects, factor, "left")
        prediction = (
            sum(zeroifnull(f"_of_{factor}") for factor in self.factors) + self.mean
        )
        return joined.select(*df.columns, prediction.alias(output_col))


def aggregate_cells(
    records: DataFrame, factors: Sequence[str], target: Column
) -> DataFrame:
    """Count ``records`` and sum the target as ``total`` per combination of non-null levels."""
    aggregates = [count("*").alias("records"), F.sum(target).alias("total")]
    return materialize(records.groupBy(*factors).agg(*aggregates))


def fit_effects(
    cells: DataFrame, factors: Sequence[str], penalty: float
) -> EffectsModel:
    """Fit the ridge model. Factors may have any cardinality; list the highest-cardinality first.

    Each cell has exactly one level of the first factor, so that factor's effects have a closed
    form given the others. Eliminating them leaves a reduced system (the Schur complement), which
    the conjugate gradient method solves in few iterations. All vectors are stored as DataFrames.
    """
    first_factor, *other_factors = factors
    mean = cells.agg(F.sum("total") / F.sum("records")).first()[0] or 0.0
    record_count = F.sum("records").cast("double")
    centred_total = F.sum("total") - record_count * mean
    vector_id = 2 * monotonically_increasing_id()

    # The system matrix is a weighted sum of outer products of sparse vectors: a positive term per
    # combination of the other factors and a negative term per level of the first factor.
    shrinkage = -1 / (record_count + penalty)
    eliminated = cells.groupBy(first_factor).agg(
        shrinkage.alias("weight"), (shrinkage * centred_total).alias("target")
    )
    eliminated = materialize(eliminated.withColumn("vector", vector_id + 1))
    combinations = (
        cells.groupBy(other_factors)
        .agg(record_count.alias("weight"), centred_total.alias("target"))
        .withColumn("vector", vector_id)
        .select(
            "vector",
            _explode_levels(other_factors),
            lit(1.0).alias("value"),
            "weight",
            "target",
        )
    )
    cooccurrences = cells.select(
        first_factor, _explode_levels(other_factors), "records"
    ).groupBy(first_factor, *_LEVEL_KEYS)
    cooccurrences = (
        cooccurrences.agg(record_count.alias("value"))
        .join(eliminated, first_factor)
        .drop(first_factor)
    )
    entries = materialize(combinations.unionByName(cooccurrences))

    effects = _solve_conjugate_gradient(entries, penalty)
    first_factor_effect = col("weight") * col("product") - col("target")
    first_factor_terms = eliminated.join(
        _inner_products(entries, broadcast_if_small(effects), "effect"), "vector"
    )
    all_effects = effects.union(
        first_factor_terms.select(lit(first_factor), first_factor, first_factor_effect)
    )
    return EffectsModel(factors, mean, materialize(all_effects))


def _explode_levels(factors: Sequence[str]) -> Column:
    pairs = (
        struct(lit(name).alias("factor"), col(name).alias("level")) for name in factors
    )
    return inline(array(*pairs))


def _inner_products(entries: DataFrame, levels: DataFrame, column: str) -> DataFrame:
    """Compute the inner ``product`` of each sparse vector with a column of per-level values."""
    terms = entries.join(levels.select(*_LEVEL_KEYS, column), _LEVEL_KEYS)
    return terms.groupBy("vector").agg(
        F.sum(col("value") * col(column)).alias("product")
    )


def _solve_conjugate_gradient(entries: DataFrame, penalty: float) -> DataFrame:
    """Solve for the effects using conjugate gradient with a Jacobi (diagonal) preconditioner.

    Each iteration costs one write and one global aggregation.
    """
    effect, residual, direction, matvec = map(
        col, ("effect", "residual", "direction", "image")
    )
    value, weight, diagonal = map(col, ("value", "weight", "diagonal"))
    state = materialize(
        entries.groupBy(_LEVEL_KEYS).agg(
            (F.sum(weight * value * value) + penalty).alias("diagonal"),
            F.sum(col("target") * value).alias("residual"),
        )
    ).withColumns({"effect": lit(0.0), "direction": residual / diagonal})
    join_strategy = "broadcast" if is_small(state) else "merge"
    error_threshold = None

    for _ in range(_MAX_ITERATIONS):
        matvec_terms = (
            entries.join(
                _inner_products(entries, state.hint(join_strategy), "direction"),
                "vector",
            )
            .select(*_LEVEL_KEYS, (weight * value * col("product")).alias("image"))
            .unionByName(
                state.withColumn("image", penalty * direction), allowMissingColumns=True
            )
        )
        state = materialize(add_up(matvec_terms, _LEVEL_KEYS))
        pairs = [(residual, residual), (residual, matvec), (matvec, matvec)]
        terms = [
            direction * matvec,
            *(left * right / diagonal for left, right in pairs),
        ]
        curvature, error, cross_term, quadratic_term = state.agg(
            *map(zeroifnull, map(F.sum, terms))
        ).first()
        error_threshold = error_threshold or error * _TOLERANCE**2
        if error <= error_threshold:
            return state.select(*_LEVEL_KEYS, "effect")
        step_size = error / curvature
        # Derive the ratio of new to current error algebraically to avoid another pass.
        error_ratio = max(
            1 - (2 * step_size * cross_term - step_size**2 * quadratic_term) / error, 0
        )
        state = state.withColumns(
            {
                "effect": effect + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        ).withColumn("direction", residual / diagonal + error_ratio * direction)
    raise ArithmeticError(f"the effects did not settle within {_MAX_ITERATIONS} steps")
