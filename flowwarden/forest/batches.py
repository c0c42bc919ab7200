"""Apply a broadcast forest to Arrow batches. Each method takes the forest's features as a single struct."""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from flowwarden.forest.arrays import Forest
from flowwarden.forest.leaves import Boxes, LeafIndex
from flowwarden.forest.search import greedy_replacements, least_intensity
from flowwarden.forest.shapley import ShapleyTables
from flowwarden.forest.walks import TraversalScorer

REASON_SEPARATOR = " | "

# Round off floating-point noise so that it cannot break ties or give a zero contribution a sign.
_CONTRIBUTION_DECIMALS = 14


class ForestBatchScorer:
    """Score Arrow batches using lookup tables that are built lazily per task and reused across its batches."""

    def __init__(self, arrays: Broadcast) -> None:
        self._arrays = arrays

    @cached_property
    def _forest(self) -> Forest:
        return Forest(**self._arrays.value)

    @cached_property
    def _index(self) -> LeafIndex:
        return LeafIndex(Boxes.of_forest(self._forest))

    @cached_property
    def _scorer(self) -> TraversalScorer | LeafIndex:
        return (
            TraversalScorer(self._forest)
            if TraversalScorer.suits(self._forest)
            else self._index
        )

    @cached_property
    def _shapley(self) -> ShapleyTables:
        return ShapleyTables(self._forest)

    def scores(self, flows: pa.StructArray) -> pa.Array:
        """Return the threat score of each flow."""
        return pa.array(self._scorer.scores(self._filled(flows)))

    def contributions(self, flows: pa.StructArray) -> pa.Array:
        """Return the Shapley contributions of each flow, in feature order."""
        values = self._contributions(self._filled(flows)).T.ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(flows) + 1) * flows.type.num_fields, values
        )

    def explanations(self, flows: pa.StructArray, reasons: int) -> pa.Array:
        """Format each flow's largest contributions by magnitude as text.

        Formatting is done here because Python rounds a double's exact binary value, whereas Spark
        rounds its shortest decimal representation and would show 0.35 as 0.4.
        """
        features = self._filled(flows)
        contributions = self._contributions(features)
        top_indices = np.argsort(-np.abs(contributions), axis=0, kind="stable")[
            :reasons
        ]
        values = np.take_along_axis(features, top_indices, axis=0)
        raises_risk = np.take_along_axis(contributions, top_indices, axis=0) > 0
        names = pa.array(
            [header.replace("_", " ") for header in self._forest.headers.tolist()]
        )
        formatted_reasons = map(
            _format_reasons, map(names.take, top_indices), values, raises_risk
        )
        return pc.binary_join_element_wise(*formatted_reasons, REASON_SEPARATOR)

    def explained_scores(self, flows: pa.StructArray, reasons: int) -> pa.Array:
        """Return `threat_score` and `explanation` together so each flow's features are transferred only once."""
        columns = [self.scores(flows), self.explanations(flows, reasons)]
        return pa.StructArray.from_arrays(columns, ["threat_score", "explanation"])

    def least_intensity(
        self,
        flows: pa.StructArray,
        means: dict[str, float | None],
        percents: Sequence[int],
    ) -> pa.Array:
        """Return `intensity_pct` and `score_after` for the smallest evading perturbation, or the largest if none."""
        targets = {
            self._position(name): mean
            for name, mean in means.items()
            if mean is not None
        }
        columns = least_intensity(
            self._scorer.scores, self._filled(flows), targets, percents
        )
        return pa.StructArray.from_arrays(columns, ["intensity_pct", "score_after"])

    def greedy_replacements(
        self, flows: pa.StructArray, means: dict[str, float | None]
    ) -> pa.Array:
        """Return `replaced_features` and `score_after` from a greedy evasion attack on each flow."""
        targets = {self._position(name): mean for name, mean in means.items()}
        replaced, scores = greedy_replacements(
            self._scorer.scores, self._filled(flows), targets
        )
        offsets = np.concatenate([[0], np.cumsum((replaced >= 0).sum(axis=1))])
        names = pa.ListArray.from_arrays(
            offsets, pa.array(self._forest.columns).take(replaced[replaced >= 0])
        )
        return pa.StructArray.from_arrays(
            [names, scores], ["replaced_features", "score_after"]
        )

    def leaf_visits(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate a partition of `features` and `label` into one row of counts per visited leaf."""
        forest = self._forest
        leaves = self._forest.leaves()
        counts_by_label = np.zeros((2, len(leaves)), dtype=np.int64)
        for batch in batches:
            features = self._filled(batch["features"])
            labels = batch["label"].to_numpy()
            for label, counts in enumerate(counts_by_label):
                counts += self._index.visits(features[:, labels == label])
        tree_indices = forest.tree_of(leaves)
        visits = {
            "tree_id": forest.tree_ids[tree_indices],
            "leaf_no": (leaves - forest.roots[tree_indices]).astype(np.int32),
            "flow_count": counts_by_label.sum(axis=0),
            "malicious_flows": counts_by_label[1],
        }
        yield pa.record_batch(visits).filter(counts_by_label.any(axis=0))

    def _position(self, feature: str) -> int:
        return self._forest.columns.tolist().index(feature)

    def _filled(self, flows: pa.StructArray) -> np.ndarray:
        return _feature_matrix(flows, self._forest.fill_values)

    def _contributions(self, features: np.ndarray) -> np.ndarray:
        return self._shapley.contributions(features).round(_CONTRIBUTION_DECIMALS) + 0.0


class RuleBatchScorer:
    """Score Arrow batches using only a rule table, broadcast as the fields of `Boxes`."""

    def __init__(self, boxes: Broadcast, fill_values: Sequence[float]) -> None:
        self._boxes = boxes
        self._fill_values = np.array(fill_values)

    @cached_property
    def _index(self) -> LeafIndex:
        return LeafIndex(Boxes(*self._boxes.value))

    def scores(self, flows: pa.StructArray) -> pa.Array:
        """Return the score of each flow's matching rule, averaged over the trees."""
        return pa.array(self._index.scores(_feature_matrix(flows, self._fill_values)))


def _feature_matrix(flows: pa.StructArray, fill_values: np.ndarray) -> np.ndarray:
    values = np.array(
        [field.to_numpy(zero_copy_only=False) for field in flows.flatten()], dtype=float
    )
    return np.where(np.isfinite(values), values, fill_values[:, None])


def _format_reasons(
    names: pa.Array, values: np.ndarray, raises_risk: np.ndarray
) -> pa.Array:
    """Format one reason per flow. Values are deduplicated by bit pattern, so negative zero keeps its sign."""
    patterns, inverse = np.unique(
        np.ascontiguousarray(values).view(np.int64), return_inverse=True
    )
    formatted_values = pa.array(
        [f"{value:.1f}" for value in patterns.view(float).tolist()], pa.string()
    ).take(inverse)
    effects = pc.if_else(raises_risk, " increased risk", " decreased risk")
    return pc.binary_join_element_wise(names, "=", formatted_values, effects, "")
