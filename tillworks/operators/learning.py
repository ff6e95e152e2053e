"""Feature encoding for MLlib, k-means clustering and model evaluation.

A categorical feature such as the seller may have millions of levels, so it is target encoded
rather than indexed in memory. Each level gets an *effect*, the deviation of its labels from the
global mean, and the effects are applied with a join. The model then needs one weight per feature.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.expressions import explode_records, literal, aliased_columns
from tillworks.operators.frames import with_running_total
from tillworks.operators.joins import lookup_join
from tillworks.session import map_concurrently


@dataclass(frozen=True)
class Features:
    """SQL expressions for the label and for the categorical and numeric features."""

    label: str
    categories: Mapping[str, str]
    numbers: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """Feature names, in the order of the encoded ``point`` array."""
        return [
            *self.categories,
            *self.numbers,
            *(f"{name}_missing" for name in self.numbers),
        ]


def compute_level_effects(
    examples: DataFrame, features: Features, smoothing: int = 20
) -> DataFrame:
    """Compute the target encoding of each categorical level: ``feature, level, examples, effect``.

    Each level gets ``smoothing`` pseudo-observations at the global mean, which shrinks the effect
    of rare levels toward zero.
    """
    global_mean = examples.selectExpr(f"coalesce(avg({features.label}), 0)").first()[0]
    levels = explode_records(
        {"feature": literal(name), "level": f"string({expr})"}
        for name, expr in features.categories.items()
    )
    return (
        examples.selectExpr(
            f"{features.label} - double({global_mean!r}) AS deviation", levels
        )
        .filter("level IS NOT NULL")
        .groupBy("feature", "level")
        .agg(
            *aliased_columns(
                examples="count(*)", effect=f"sum(deviation) / (count(*) + {smoothing})"
            )
        )
    )


def encode(examples: DataFrame, features: Features, effects: DataFrame) -> DataFrame:
    """Add the feature array ``point``, encoding unseen levels as 0 and flagging null numerics."""
    encoded = examples
    for name, expr in features.categories.items():
        feature_effects = effects.filter(f"feature = {literal(name)}")
        encoded = lookup_join(
            encoded.selectExpr("*", f"string({expr}) AS {name}_level"),
            feature_effects.selectExpr(
                f"level AS {name}_level", f"effect AS {name}_effect"
            ),
            f"{name}_level",
        )
    feature_exprs = [
        *(f"{name}_effect" for name in features.categories),
        *features.numbers.values(),
        *(f"{expr} IS NULL" for expr in features.numbers.values()),
    ]
    elements = ", ".join(f"coalesce(double({expr}), 0)" for expr in feature_exprs)
    return encoded.selectExpr(*examples.columns, f"array({elements}) AS point")


def standardise(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add ``point``, the ``features`` scaled to mean 0 and variance 1. Constant features are 0."""
    stats = df.selectExpr(
        *(
            f"struct(avg({v}), stddev_pop({v}), min({v}) < max({v}))"
            for v in features.values()
        )
    ).first()
    scaled = [
        f"({expr} - double({mean!r})) / double({stddev!r})" if has_variance else "0D"
        for expr, (mean, stddev, has_variance) in zip(features.values(), stats)
    ]
    return df.selectExpr("*", f"array({', '.join(scaled)}) AS point")


def aggregate_grid_cells(
    points: DataFrame, dimensions: int, cell_width: float = 0.1
) -> DataFrame:
    """Bin standardised points into a centroid ``point`` and ``weight`` per non-empty grid cell.

    The number of cells grows very slowly with the data, so after a single pass over the points,
    clustering is cheap even with many iterations and restarts.
    """
    axes = range(dimensions)
    cell_keys = aliased_columns(
        **{f"cell_{axis}": f"floor(point[{axis}] / {cell_width})" for axis in axes}
    )
    centroid = f"array({', '.join(f'avg(point[{axis}])' for axis in axes)})"
    return points.groupBy(*cell_keys).agg(
        *aliased_columns(point=centroid, weight="count(*)")
    )


def assign_clusters(
    points: DataFrame, cells: DataFrame, num_clusters: int, restarts: int = 3
) -> DataFrame:
    """Add ``cluster_id`` using the lowest-cost of several k-means models fitted to ``cells``."""
    k = min(num_clusters, cells.count())
    if k < 2:
        return points.withColumn("cluster_id", F.lit(0))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(k=k, seed=seed, weightCol="weight", initMode="random", tol=0.01)
        return kmeans.fit(with_feature_vector(cells))

    models = map_concurrently(cells.sparkSession, fit, range(restarts)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    predictions = best_model.transform(with_feature_vector(points))
    return predictions.withColumnRenamed("prediction", "cluster_id").drop("features")


def area_under_roc(predictions: DataFrame, label: str, probability: str) -> DataFrame:
    """Return one row with the ``examples`` count and the exact ROC AUC.

    AUC is the probability that a positive example scores above a negative one. Ties count as half.
    """
    counts_by_score = predictions.groupBy(F.expr(f"{probability} AS step")).agg(
        *aliased_columns(
            positives=f"count_if({label})", negatives=f"count_if(NOT {label})"
        )
    )
    pair_count = "double(sum(positives)) * sum(negatives)"
    return with_running_total(
        counts_by_score, "negatives", "step", "floor(step * 100000)"
    ).agg(
        *aliased_columns(
            examples="coalesce(sum(positives + negatives), 0)",
            area_under_roc=f"try_divide(sum(positives * (before + negatives / 2)), {pair_count})",
        )
    )


def with_feature_vector(points: DataFrame) -> DataFrame:
    """Add ``features``, the ``point`` array converted to an MLlib vector."""
    return points.withColumn("features", array_to_vector(F.col("point")))
