"""A weakly supervised quality classifier: a linear model over hashed features, trained on label model posteriors.

No labelled data is needed. The classifier uses only the text, so it can also score documents on which the labelling
functions abstain or are wrong.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from claimtally.llm.text_arrays import (
    chunk_batches,
    hash_strings,
    list_sums,
    list_parent_indices,
)
from claimtally.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    TokenizedTexts,
    apply_labelling_functions,
)
from claimtally.sources.workspace import scratch_space

FEATURE_HASH_BITS = 16
# Approximate size of the random sample used to fit the logistic regression. The label model uses all documents.
TRAINING_DOCUMENTS = 10_000

_EXAMPLES_PER_TASK = 2000
_REPETITION_FEATURE_INDEX = 0
_EXAMPLE_SCHEMA = StructType().add("features", VectorUDT()).add("is_good", "double")

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class QualityClassifier:
    """A label model, plus the ``weights`` and ``intercept`` of a logistic regression trained on its soft labels."""

    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        training_documents: int = TRAINING_DOCUMENTS,
    ) -> "QualityClassifier":
        """Train on documents with words, using each as a positive and a negative example weighted by its posterior.

        If there are no such documents, every text with words will score 0.5.
        """

        def compute_votes(batches: _Batches) -> _Batches:
            for chunk in chunk_batches(batches):
                words = TokenizedTexts(chunk["text"])
                votes = apply_labelling_functions(labelling_functions, words)[
                    words.counts > 0
                ]
                yield pa.record_batch(
                    {"votes": pa.array(list(votes), pa.list_(pa.int64()))}
                )

        label_model = LabelModel.fit(
            docs.select("text").mapInArrow(compute_votes, "votes array<long>"),
            len(labelling_functions),
        )

        def build_examples(batches: _Batches) -> _Batches:
            for chunk in chunk_batches(batches):
                words = TokenizedTexts(chunk["text"])
                soft_labels = label_model.posterior(
                    apply_labelling_functions(labelling_functions, words)
                )
                yield pa.record_batch(
                    {"features": _to_sparse_vectors(words), "is_good": soft_labels}
                ).filter(words.counts > 0)

        sampled_docs = docs.filter(
            f"pmod(xxhash64(doc_id, text), {max(docs.count(), 1)}) < {training_documents}"
        )
        examples = (
            sampled_docs.select("text")
            .repartition(training_documents // _EXAMPLES_PER_TASK + 1)
            .mapInArrow(build_examples, _EXAMPLE_SCHEMA)
            .selectExpr(
                "features", "stack(2, 1D, is_good, 0D, 1 - is_good) as (label, weight)"
            )
        )
        with scratch_space(docs.sparkSession) as save:
            examples = save(examples)
            if examples.isEmpty():
                return cls(label_model, np.zeros(1 << FEATURE_HASH_BITS), 0.0)
            estimator = LogisticRegression(
                weightCol="weight", regParam=1e-4, standardization=False, tol=1e-3
            )
            lr_model = estimator.fit(
                examples.coalesce(training_documents // _EXAMPLES_PER_TASK + 1)
            )
        return cls(label_model, lr_model.coefficients.toArray(), lr_model.intercept)

    def to_json(self) -> str:
        """Serialize the classifier to JSON so that later batches can be scored on the same scale."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, json_str: str) -> "QualityClassifier":
        """Deserialize :meth:`to_json` output."""
        fields = json.loads(json_str)
        label_model = LabelModel(
            **{name: np.array(values) for name, values in fields["label_model"].items()}
        )
        return cls(label_model, np.array(fields["weights"]), fields["intercept"])

    def score(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return one row per document: ``doc_id``, ``score`` (the probability that it is high quality) and ``kept``.

        Texts that are null, empty or contain no words score 0.
        """
        weights, intercept = self.weights, self.intercept

        def score_batches(batches: _Batches) -> _Batches:
            for chunk in chunk_batches(batches):
                words = TokenizedTexts(chunk["text"])
                feature_indices, values, offsets = _hash_features(words)
                margins = (
                    list_sums(weights[feature_indices] * values, offsets) + intercept
                )
                scores = np.where(words.counts > 0, (1 + np.tanh(margins / 2)) / 2, 0)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "score": scores,
                        "kept": scores >= min_score,
                    }
                )

        texts = docs.selectExpr("bigint(doc_id) as doc_id", "text")
        return texts.mapInArrow(
            score_batches, "doc_id long, score double, kept boolean"
        )


def _hash_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features in CSR layout: each text's sorted feature indices, their values, and the row offsets.

    Each word contributes a shape feature (``Hello!`` has the shape ``Aa!``), plus a word feature on its first
    occurrence or the repetition feature on later ones. Values are the square roots of the features' relative
    frequencies, so each text's vector has unit L2 norm.
    """
    shapes = pc.replace_substring_regex(words.spellings, r"\p{Ll}+", "a")
    shapes = pc.replace_substring_regex(
        shapes, r"[\p{Lu}0-9]+", "A"
    ).dictionary_encode()
    shape_features, word_features = (
        (hashes >> np.uint64(64 - FEATURE_HASH_BITS)).view(np.int64)
        for hashes in (
            ~hash_strings(shapes.dictionary)[shapes.indices],
            hash_strings(words.spellings),
        )
    )
    packed_keys = [
        (list_parent_indices(words.offsets) << FEATURE_HASH_BITS)
        + shape_features[words.ids],
        (list_parent_indices(words.distinct_offsets) << FEATURE_HASH_BITS)
        + word_features[words.distinct_ids],
        (
            list_parent_indices(words.offsets - words.distinct_offsets)
            << FEATURE_HASH_BITS
        )
        + _REPETITION_FEATURE_INDEX,
    ]
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    text_indices, feature_indices = np.divmod(unique_keys, 1 << FEATURE_HASH_BITS)
    return (
        feature_indices,
        np.sqrt(counts / (2 * words.counts[text_indices])),
        np.searchsorted(text_indices, np.arange(len(words.offsets))),
    )


def _to_sparse_vectors(words: TokenizedTexts) -> pa.StructArray:
    """Return the hashed features as an Arrow struct array matching MLlib's sparse vector schema."""
    feature_indices, values, offsets = _hash_features(words)
    fields = {
        "type": np.zeros(len(words.counts), np.int8),
        "size": np.full(len(words.counts), 1 << FEATURE_HASH_BITS, np.int32),
        "indices": pa.ListArray.from_arrays(offsets, feature_indices.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, values),
    }
    return pa.record_batch(fields).to_struct_array()
