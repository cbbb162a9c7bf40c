"""An MLlib random forest classifier with deep trees, bootstrap sampling and Gini impurity."""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.models.encoding import Encoder
from parcelscope.models.split import SEED, stratified_sample
from parcelscope.models.training import TrainingSet
from parcelscope.operators.concurrency import run_concurrently
from parcelscope.sources.scratch import checkpoint

TREES = 250
MIN_LEAF_ROWS = 15
MAX_DEPTH = 30
# Across several train/test splits, 128 or 512 bins took longer and ranked held-out orders no better.
MAX_BINS = 32
MAX_TRAINING_ROWS = 100_000
# MLlib uses about 3 KB of memory per row during training.
ROWS_PER_TASK = 100_000
MIN_TASKS = 8


@dataclass(frozen=True)
class ForestModel:
    """A fitted random forest made up of concurrently trained MLlib subforests (``groves``)."""

    encoder: Encoder
    groves: tuple[RandomForestClassificationModel, ...]

    @classmethod
    def fit(
        cls,
        training_set: TrainingSet,
        trees: int = TREES,
        seed: int = SEED,
        max_training_rows: int = MAX_TRAINING_ROWS,
        max_bins: int = MAX_BINS,
    ) -> ForestModel:
        """Train each tree on its own bootstrap sample, with at least ``MIN_LEAF_ROWS`` rows per leaf.

        Training uses a seeded, stratified sample of at most ``max_training_rows`` rows. This bounds the training
        time and the size of the model, which every scoring task holds in memory. Numeric features are discretised
        into ``max_bins`` equal-frequency bins. The same rows and seed produce the same forest on any cluster.
        """
        num_partitions = math.ceil(
            min(training_set.size, max_training_rows) / ROWS_PER_TASK
        )
        # Each task sends a histogram per node, so parallelise small datasets across subforests rather than partitions.
        num_subforests = min(math.ceil(MIN_TASKS / num_partitions), trees)
        *subforest_seeds, sample_seed = random.Random(seed).sample(
            range(2**31), num_subforests + 1
        )
        sampled_df = stratified_sample(
            training_set.rows, training_set.label_rows, max_training_rows, sample_seed
        )
        # Bootstrap sampling depends on row order, so sort and checkpoint to keep it deterministic.
        train_df = checkpoint(
            training_set.encoder.with_vector(sampled_df)
            .repartition(num_partitions, "order_id")
            .sortWithinPartitions("order_id")
            .select("label", "features", training_set.weight())
        )
        # Without metadata MLlib treats the indicators as continuous features, which is equivalent and faster.
        train_df = train_df.withMetadata("features", {})

        def fit_subforest(index: int) -> RandomForestClassificationModel:
            return RandomForestClassifier(
                weightCol="weight",
                numTrees=len(range(index, trees, num_subforests)),
                impurity="gini",
                featureSubsetStrategy="sqrt",
                minInstancesPerNode=MIN_LEAF_ROWS,
                maxDepth=MAX_DEPTH,
                maxBins=max_bins,
                seed=subforest_seeds[index],
                cacheNodeIds=True,
            ).fit(train_df)

        return cls(
            training_set.encoder,
            tuple(
                run_concurrently(
                    training_set.rows.sparkSession, range(num_subforests), fit_subforest
                ).values()
            ),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, the weighted leaf proportion of label 1 averaged over all trees."""
        # Use dense vectors: each tree node reads one entry, which would require a search in a sparse vector.
        scored_df = self.encoder.with_vector(df).withColumn(
            "features", array_to_vector(vector_to_array("features"))
        )
        for index, subforest in enumerate(self.groves):
            output_params = {
                subforest.rawPredictionCol: f"votes_{index}",
                subforest.probabilityCol: "",
                subforest.predictionCol: "",
            }
            scored_df = subforest.transform(scored_df, output_params)
        positive_votes = sum(
            vector_to_array(F.col(f"votes_{index}"))[1]
            for index in range(len(self.groves))
        )
        num_trees = sum(subforest.getNumTrees for subforest in self.groves)
        return scored_df.select(
            *df.columns, (positive_votes / num_trees).alias("probability")
        )
