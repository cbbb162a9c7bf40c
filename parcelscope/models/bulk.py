"""Vectorized random forest inference for large inputs, such as every what-if variant of every order.

MLlib scores one row at a time, at about half a millisecond per row. Here each task evaluates a tree on a whole
batch using bitmasks with one bit per row. Votes are summed in MLlib's order, so the results are identical.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.models.encoding import Encoder, slot_column
from parcelscope.models.forest import ForestModel
from parcelscope.models.training import Classifier
from parcelscope.operators.concurrency import run_concurrently
from parcelscope.sources.scratch import create_scratch_folder

# Every node is visited once per batch, regardless of batch size. A batch of this size holds about 15 MB of input.
BATCH_ROWS = 130_000


def to_bulk_scorer(model: Classifier) -> Classifier:
    """Convert a forest to an equivalent vectorized scorer. Other models are returned unchanged."""
    return BulkForest.of(model) if isinstance(model, ForestModel) else model


@dataclass(frozen=True)
class BulkForest:
    """A forest whose trees are broadcast as arrays. Their size is bounded by the forest's training sample."""

    encoder: Encoder
    mean_vote: Callable[[Column], Column]

    @classmethod
    def of(cls, forest: ForestModel, batch_size: int = BATCH_ROWS) -> BulkForest:
        encoder = forest.encoder
        spark = forest.encoder.vocabulary.sparkSession
        subforest_nodes = run_concurrently(
            spark,
            range(len(forest.groves)),
            lambda i: _load_tree_nodes(spark, forest.groves[i]),
        )
        nodes = pd.concat(
            [pdf.assign(grove=i) for i, pdf in subforest_nodes.items()],
            ignore_index=True,
        )
        splits = nodes.groupby(["input", "threshold"])
        nodes["split"] = splits.ngroup().fillna(-1)

        # Each vector entry is either a numeric feature or the one-hot indicator for one slot of a categorical feature.
        num_numeric = len(encoder.scaling.means)
        features = [(col_index, None) for col_index in range(num_numeric)]
        features += [
            (num_numeric + i, slot)
            for i, width in enumerate(encoder.widths.values())
            for slot in range(width)
        ]
        conditions = [
            (*features[feature_index], threshold)
            for feature_index, threshold in splits.size().index
        ]
        subforests = [
            [_tree_to_arrays(tree) for _, tree in subforest.groupby("tree")]
            for _, subforest in nodes.groupby("grove")
        ]
        return cls(
            encoder,
            _make_scoring_udf(
                spark.sparkContext.broadcast((conditions, subforests)), batch_size
            ),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, the weighted fraction of label 1 in each row's leaf, averaged over all trees."""
        numeric_cols = self.encoder.scaling.columns().values()
        slot_cols = [
            F.coalesce(slot_column(name), F.lit(-1)) for name in self.encoder.widths
        ]
        probability = self.mean_vote(F.struct(*numeric_cols, *slot_cols))
        return self.encoder.with_slots(df).select(
            *df.columns, probability.alias("probability")
        )


def _load_tree_nodes(
    spark: SparkSession, subforest: RandomForestClassificationModel
) -> pd.DataFrame:
    """Save the subforest and read back each tree's nodes in preorder. Leaves have a null threshold."""
    path = f"{create_scratch_folder(spark, 'grove')}/model"
    subforest.save(path)
    weights = F.col("nodeData.impurityStats")
    nodes = spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"),
        "nodeData.id",
        F.col("nodeData.split.featureIndex").alias("input"),
        F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
        F.coalesce(F.try_divide(weights[1], weights[0] + weights[1]), F.lit(0.0)).alias(
            "share"
        ),
    )
    return nodes.toArrow().to_pandas().sort_values(["tree", "id"])


def _tree_to_arrays(tree: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Encode a tree as one traversal step per node and an array of leaf probabilities indexed by Gray code.

    An internal node's step is its split index. The Gray codes of consecutive leaves differ in one bit, and a
    leaf's step is the bitwise complement of the index of the bit that flips next.
    """
    steps = tree["split"].to_numpy(np.int32, copy=True)
    is_leaf = steps < 0
    leaf_indices = np.arange(is_leaf.sum() + 1)
    gray_codes = leaf_indices ^ (leaf_indices >> 1)
    steps[is_leaf] = ~np.log2(gray_codes[:-1] ^ gray_codes[1:]).round().astype(np.int32)
    leaf_probs = np.zeros(gray_codes.max() + 1)
    leaf_probs[gray_codes[:-1]] = tree["share"].to_numpy()[is_leaf]
    return steps, leaf_probs


def _make_scoring_udf(forest: Broadcast, batch_size: int) -> Callable[[Column], Column]:
    """Create the scoring pandas UDF. Its helpers are nested so executors do not need this package installed."""

    def score_tree(
        steps: np.ndarray,
        leaf_probs: np.ndarray,
        right_masks: list[np.ndarray],
        num_rows: int,
    ) -> np.ndarray:
        # Track the rows that have not reached a leaf and, for each open split, those that end right of its left subtree.
        remaining = np.packbits(np.ones(num_rows, bool))
        stack = [np.zeros_like(remaining)]
        bit_planes = [
            np.zeros_like(remaining) for _ in range((len(leaf_probs) - 1).bit_length())
        ]
        for step in steps.tolist():
            if step >= 0:
                deferred = remaining & right_masks[step]
                deferred |= stack[-1]
                stack.append(deferred)
            else:
                remaining = stack.pop()
                bit_planes[~step] ^= remaining
        gray_codes = np.zeros(num_rows, np.min_scalar_type(len(leaf_probs)))
        for bit_plane in reversed(bit_planes):
            gray_codes += gray_codes
            gray_codes += np.unpackbits(bit_plane, count=num_rows)
        return leaf_probs.take(gray_codes)

    def score_batches(batches: list[pd.DataFrame]) -> pd.Series:
        conditions, subforests = forest.value
        columns = [column.to_numpy() for _, column in pd.concat(batches).items()]
        if any(np.isnan(column).any() for column in columns):
            raise ValueError("A row to be scored lacks a numeric feature")
        right_masks = [
            np.packbits(
                (columns[col_index] if slot is None else columns[col_index] == slot)
                > threshold
            )
            for col_index, slot, threshold in conditions
        ]
        total = sum(
            sum(score_tree(*tree, right_masks, len(columns[0])) for tree in subforest)
            for subforest in subforests
        )
        return pd.Series(total / sum(map(len, subforests)))

    def predict_proba(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += len(batch)
            if num_rows >= batch_size:
                yield score_batches(buffer)
                buffer, num_rows = [], 0
        if num_rows:
            yield score_batches(buffer)

    return F.pandas_udf(predict_proba, "double")
