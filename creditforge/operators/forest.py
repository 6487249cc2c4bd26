"""A reproducible Spark ML random forest that stores its feature names with the model."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    greatest,
    least,
    lit,
    transform,
    when,
)

from creditforge.operators.splits import SEED
from creditforge.sources.versions import VersionedFolder
from creditforge.sources.workspace import checkpoint

log = logging.getLogger(__name__)

DECISION_THRESHOLD = 0.5
# Maximum tree depth supported by Spark ML.
MAX_DEPTH = 30

# Training partition sizing: small datasets still use a few cores, and large ones are split so that
# each partition's bagged rows fit in task memory. Both are independent of cluster size.
_FEW_ROWS, _FEW_PARTITIONS = 800, 8
_MAX_ROWS_PER_PARTITION = 250_000
_MAX_FEATURE_VALUE = 1e307
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class NoTrainingExamplesError(ValueError):
    """Raised when saving a forest that was fitted on an empty training set."""


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each split considers sqrt(n_features) features."""

    n_trees: int
    max_depth: int
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.n_trees < 1 or not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"a forest needs a tree or more, of depth 0 to {MAX_DEPTH}"
            )


SMALL_FOREST = ForestSettings(n_trees=20, max_depth=5)
LARGE_FOREST = ForestSettings(n_trees=100, max_depth=10)


def predicted_class(probability: Column) -> Column:
    """Return 1 above the decision threshold, 0 otherwise, or null if the probability is null."""
    return (probability > DECISION_THRESHOLD).cast("int")


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. Expects a ``features`` array column in ``feature_names`` order.

    If the training set was empty, ``model`` is None: reports show single-node trees, predictions
    are null, and the forest cannot be saved.
    """

    model: RandomForestClassificationModel | None
    feature_names: tuple[str, ...]
    n_trees: int

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_names: Sequence[str],
        keys: Sequence[str],
        settings: ForestSettings = LARGE_FOREST,
    ) -> Forest:
        """Train on ``features`` to predict the binary ``label``; ``keys`` only identify rows.

        Spark draws bootstrap samples per partition, so rows are first repartitioned and sorted by
        key. This makes training deterministic regardless of input order or cluster size.
        """
        n_examples = examples.count()
        if not n_examples:
            log.warning("there is no example to learn from; all estimates will be null")
            return cls(None, tuple(feature_names), settings.n_trees)
        partitioned_df = examples.repartition(
            _num_training_partitions(n_examples), *keys
        ).sortWithinPartitions(*keys)
        training_df = partitioned_df.select(
            array_to_vector(_clip_infinities(col("features"))).alias("_vector"),
            col("label").cast("double").alias("label", metadata=_BINARY_LABEL),
        )
        classifier = RandomForestClassifier(
            featuresCol="_vector",
            probabilityCol="_probabilities",
            predictionCol="",
            rawPredictionCol="_votes",
            numTrees=settings.n_trees,
            maxDepth=settings.max_depth,
            featureSubsetStrategy="sqrt",
            seed=settings.seed,
            # Caching node IDs halves the training time. Lost cache partitions are recomputed from
            # the checkpointed input, so the cache needs no checkpoints of its own.
            cacheNodeIds=True,
            checkpointInterval=-1,
        )
        return cls(
            classifier.fit(checkpoint(training_df)),
            tuple(feature_names),
            settings.n_trees,
        )

    def score(self, df: DataFrame, votes: bool = False) -> DataFrame:
        """Replace ``features`` with the ``probability`` of label 1 and the ``prediction``.

        ``votes`` adds an array before them: the probabilities of labels 0 and 1, summed over trees.
        """
        output_cols = [name for name in df.columns if name != "features"]
        raw_predictions = probabilities = lit(None).cast("array<double>")
        if self.model:
            df = self.model.transform(
                df.withColumn("_vector", array_to_vector("features"))
            )
            raw_predictions = vector_to_array("_votes")
            probabilities = vector_to_array("_probabilities")
        if votes:
            output_cols.append(raw_predictions.alias("votes"))
        scored_df = df.select(*output_cols, probabilities[1].alias("probability"))
        return scored_df.withColumn("prediction", predicted_class(col("probability")))

    def tree_stats(self, spark: SparkSession) -> DataFrame:
        """Return each tree's ``n_nodes`` and ``depth``, plus the forest averages rounded down."""
        n_trees = self.n_trees
        node_counts, depths = [1] * n_trees, [0] * n_trees
        if self.model:
            node_counts, depths = zip(
                *((tree.numNodes, tree.depth) for tree in self.model.trees)
            )
        table = {
            "tree_index": pa.array(range(n_trees), pa.int32()),
            "n_nodes": pa.array(node_counts, pa.int64()),
            "depth": pa.array(depths, pa.int32()),
            "avg_nodes": pa.array([sum(node_counts) // n_trees] * n_trees, pa.int64()),
            "avg_depth": pa.array([sum(depths) // n_trees] * n_trees, pa.int32()),
        }
        return spark.createDataFrame(pa.table(table))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each ``feature``, its normalized impurity importance and rank (``position``)."""
        values = self.model.featureImportances.toArray() if self.model else repeat(0.0)
        feature_importances = zip(self.feature_names, values)
        names, importances = zip(
            *sorted(feature_importances, key=lambda pair: (-pair[1], pair[0]))
        )
        table = {
            "feature": pa.array(names, pa.string()),
            "importance": pa.array(importances, pa.float64()),
            "position": pa.array(range(1, len(names) + 1), pa.int32()),
        }
        return spark.createDataFrame(pa.table(table))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model and its feature names; scoring jobs never see a partial write."""
        if self.model is None:
            raise NoTrainingExamplesError(
                f"there is no example to learn from, so {path} is left as it is"
            )
        folder = VersionedFolder(spark, path)
        subfolder = folder.new_subfolder()
        self.model.write().session(spark).save(f"{folder.path}/{subfolder}")
        folder.publish({"model": subfolder, "feature_names": self.feature_names})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load the latest forest saved under ``path``."""
        folder = VersionedFolder(spark, path)
        manifest = folder.current()
        if manifest is None:
            raise FileNotFoundError(f"no forest has been saved under {path}")
        reader = RandomForestClassificationModel.read().session(spark)
        model = reader.load(f"{folder.path}/{manifest['model']}")
        return cls(model, tuple(manifest["feature_names"]), model.getNumTrees)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether :meth:`load` would find a forest under ``path``."""
        return VersionedFolder(spark, path).current() is not None


def _clip_infinities(values: Column) -> Column:
    """Clip infinities, which Spark ML rejects in training. Tree splits depend only on ordering."""
    are_finite = (array_min(values) > -math.inf) & (array_max(values) < math.inf)
    clipped = transform(
        values,
        lambda x: greatest(least(x, lit(_MAX_FEATURE_VALUE)), lit(-_MAX_FEATURE_VALUE)),
    )
    return when(are_finite, values).otherwise(clipped)


def _num_training_partitions(n_rows: int) -> int:
    return max(
        min(_FEW_PARTITIONS, math.ceil(n_rows / _FEW_ROWS)),
        math.ceil(n_rows / _MAX_ROWS_PER_PARTITION),
    )
