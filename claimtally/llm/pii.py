"""Detect and redact PII by generating candidate spans and classifying them with gradient-boosted trees.

A fitted model is a SQL expression, so detection and redaction run in a single projection without a shuffle.
"""

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import lru_cache

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from claimtally.functions.expressions import literal, to_sql_literals, alias_exprs
from claimtally.llm.pii_candidates import (
    FEATURE_VECTOR,
    PII_KINDS,
    LOOSE_GENERATORS,
    STANDARD_GENERATORS,
    candidate_spans_expr,
)
from claimtally.llm.pii_examples import generate_synthetic_examples
from claimtally.llm.spans import cumulative_max_end, redact_spans
from claimtally.llm.text_sql import TEXT_OR_EMPTY, let, named_struct, with_text
from claimtally.sources.workspace import scratch_space

# One in this many labelled texts is held out from training to calibrate the thresholds.
CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees compiled to SQL over a ``features`` array, with a minimum redaction score for each PII kind."""

    score: str
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        min_probability: float = 0.5,
        num_trees: int = 10,
        max_depth: int = 5,
    ) -> "PiiModel":
        """Train on rows of ``text`` and labelled PII ``spans``, each with ``kind``, ``start`` and ``end``.

        A candidate is positive if it exactly matches a labelled span. Each kind's threshold is the score at which
        held-out candidates are positive with at least ``min_probability``. Kinds that never reach it get no threshold.
        """
        candidates = examples.selectExpr(
            f"explode({candidate_spans_expr(TEXT_OR_EMPTY, LOOSE_GENERATORS)}) as span",
            "spans",
            f"pmod(xxhash64(text), {CALIBRATION_FOLDS}) = 0 as held_out",
        )
        is_positive = "exists(spans, known -> (known.kind, known.start, known.end) = (span.kind, span.start, span.end))"
        with scratch_space(examples.sparkSession) as save:
            labelled_df = save(
                candidates.select(
                    "held_out",
                    *alias_exprs(
                        features=FEATURE_VECTOR, label=f"if({is_positive}, 1D, 0D)"
                    ),
                )
            )
            training_df = labelled_df.filter("not held_out").select(
                array_to_vector("features").alias("features"), "label"
            )
            if training_df.isEmpty():
                return cls("0D", {})
            score_expr = _ensemble_to_sql(
                GBTClassifier(
                    maxIter=num_trees, maxDepth=max_depth, stepSize=0.5, seed=1
                ).fit(training_df)
            )
            return cls(
                score_expr,
                _calibrate_thresholds(
                    labelled_df.filter("held_out"), score_expr, min_probability
                ),
            )

    def to_json(self) -> str:
        """Serialize the model to JSON so that later batches can be redacted consistently."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> "PiiModel":
        """Deserialize :meth:`to_json` output. It contains SQL that will be executed, so only load trusted input."""
        return cls(**json.loads(json_str))

    def find(self, docs: DataFrame) -> DataFrame:
        """Return one row per document: ``doc_id`` and ``spans`` of ``start``, ``end``, ``kind`` and ``is_standard``.

        Spans are sorted by start, then by kind. Well-formed values are always included. Spans accepted by the
        model are included unless they are contained in another span.
        """
        return docs.selectExpr("doc_id", f"{self._spans()} as spans")

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span with a placeholder such as ``[EMAIL]``. Null texts stay null."""
        return with_text(docs, redact_spans("text", self._spans()))

    def _spans(self) -> str:
        thresholds = to_sql_literals(self.thresholds.get(kind) for kind in PII_KINDS)
        kind_number = (
            f"int(array_position(array({to_sql_literals(PII_KINDS)}), span.kind))"
        )
        is_accepted = let(
            f"{self.score} >= element_at(array({thresholds}), {kind_number})",
            features=FEATURE_VECTOR,
        )
        accepted_spans = f"filter({candidate_spans_expr(TEXT_OR_EMPTY, STANDARD_GENERATORS + LOOSE_GENERATORS)}, span -> span.is_standard or {is_accepted})"
        span_struct = named_struct(
            start="span.start",
            kind_number=kind_number,
            end="span.end",
            kind="span.kind",
            is_standard="span.is_standard",
        )
        sort_key = named_struct(
            start="span.start",
            width="-span.end",
            is_loose="not span.is_standard",
            span=span_struct,
        )
        return let(
            "sort_array(filter(ordered, (span, nth) -> span.is_standard or span.end > covered[nth]))",
            ordered=f"sort_array(transform({accepted_spans}, span -> {sort_key})).span",
            covered=cumulative_max_end("ordered"),
        )


@lru_cache(maxsize=1)
def default_model(spark: SparkSession) -> PiiModel:
    """Return a model trained on synthetic examples, cached per session. Your own labelled data will give better results."""
    return PiiModel.fit(generate_synthetic_examples(spark))


def _calibrate_thresholds(
    held_out_df: DataFrame, score_expr: str, min_probability: float
) -> dict[str, float]:
    """Return, per kind, the score at which the isotonic regression of label on score reaches ``min_probability``.

    This is the cutoff that maximises the sum of ``label - min_probability`` over candidates at or above it. Scores
    are binned in steps of 0.1, so each window partition holds only a few dozen rows.
    """
    kind_expr = (
        f"array({to_sql_literals(PII_KINDS)})[int(array_position(features, 1D)) - 1]"
    )
    cutoffs = (
        held_out_df.groupBy(
            *alias_exprs(kind=kind_expr, cut=f"floor(({score_expr}) * 10) / 10D")
        )
        .agg(*alias_exprs(excess=f"sum(label - {literal(min_probability)})"))
        .selectExpr(
            "*",
            "sum(excess) over (partition by kind order by cut desc) as excess_above",
        )
    )
    return dict(
        cutoffs.filter("excess_above > 0")
        .groupBy("kind")
        .agg(*alias_exprs(cut="max_by(cut, excess_above)"))
        .collect()
    )


def _ensemble_to_sql(model: GBTClassificationModel) -> str:
    """Build a SQL expression for the weighted sum of the trees by parsing their MLlib debug strings."""

    def parse_node(lines: Iterator[str]) -> str:
        line = next(lines)
        if leaf := re.search(r"Predict: (\S+)", line):
            return literal(float(leaf[1]))
        feature_index, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
        return f"if(features[{feature_index}] <= {literal(float(threshold))}, {parse_node(lines)}, {parse_node(lines)})"

    tree_lines = (
        re.findall(r"(?:If|Predict).*", tree.toDebugString) for tree in model.trees
    )
    weighted_trees = zip(model.treeWeights, tree_lines, strict=True)
    return (
        "("
        + " + ".join(
            f"{literal(weight)} * {parse_node(iter(lines))}"
            for weight, lines in weighted_trees
        )
        + ")"
    )
