"""Boosted trees over span features, compiled into a single SQL expression."""

import json
from dataclasses import asdict, dataclass
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    exp,
    expr,
    lit,
    map_from_arrays,
    struct,
)

from caseflow.llm.pii.features import features
from caseflow.llm.training import Calibration

#: A leaf's contribution to the margin, or a split: [feature, threshold, left subtree (<=), right subtree (>)].
Tree = float | list

#: Generated by ``python -m caseflow.llm.pii.boosting``.
DEFAULT_MODEL_FILE = Path(__file__).with_name("default_model.json")


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble with its margin-to-probability calibration and a redaction threshold for each PII kind."""

    trees: list[Tree]
    calibration: Calibration
    thresholds: dict[str, float]

    @classmethod
    def load(cls, path: str | Path = DEFAULT_MODEL_FILE) -> "SpanModel":
        payload = json.loads(Path(path).read_text())
        return cls(
            payload["trees"],
            Calibration(**payload["calibration"]),
            payload["thresholds"],
        )

    def save(self, path: str | Path) -> None:
        """Write the model as JSON, with one tree per line."""
        header_json = json.dumps(
            {"calibration": asdict(self.calibration), "thresholds": self.thresholds},
            indent=2,
        )
        trees_json = ",\n    ".join(map(json.dumps, self.trees))
        Path(path).write_text(
            f'{header_json[:-2]},\n  "trees": [\n    {trees_json}\n  ]\n}}\n'
        )

    def probability(self, span: Column) -> Column:
        """Return the calibrated probability that a candidate span is PII of its kind."""
        return 1 / (
            1
            + exp(
                -self.calibration.intercept
                - self.calibration.slope * margin(self.trees, span)
            )
        )

    def threshold(self, kind: Column) -> Column:
        """Return the redaction threshold for a PII kind, or null if the kind is unknown to the model."""
        return map_from_arrays(
            lit(list(self.thresholds)), lit(list(self.thresholds.values()))
        )[kind]


def margin(trees: list[Tree], span: Column) -> Column:
    """Return a span's raw score: the sum of its leaf values across all trees."""
    feature_struct = struct(
        *(feature.alias(name) for name, feature in features(span).items())
    )
    margin_sql = " + ".join(map(_tree_to_sql, trees))
    return call_function(
        "transform", array(feature_struct), expr(f"described -> {margin_sql}")
    )[0]


def _tree_to_sql(tree: Tree) -> str:
    if not isinstance(tree, list):
        return f"{tree}D"
    feature, threshold, left, right = tree
    return f"IF(described.`{feature}` <= {threshold}D, {_tree_to_sql(left)}, {_tree_to_sql(right)})"
