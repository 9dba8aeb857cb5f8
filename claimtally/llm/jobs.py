"""Predefined jobs that each apply one operator to a directory's ``documents`` table and report per document."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2

from claimtally.llm import pii
from claimtally.llm.bpe import BytePairCodec, Vocabulary
from claimtally.llm.documents import read_documents
from claimtally.llm.fingerprints import MinHash
from claimtally.llm.jaccard_join import JaccardJoin
from claimtally.llm.language_model import InterpolatedModel
from claimtally.llm.mixing import Mixture
from claimtally.llm.pii_candidates import STANDARD_GENERATORS
from claimtally.llm.quality_classifier import QualityClassifier
from claimtally.llm.quality_rules import QualityRules
from claimtally.llm.secret_scan import GENERIC_RULES, find_secrets
from claimtally.llm.spans import count_spans_of_kind, format_spans
from claimtally.llm.token_counts import count_tokens

CONTEXT_TOKENS = 512
TRAINING_MIX = Mixture(weights=(3, 1, 2), scale=1.5, max_epochs=2)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_byte_pair_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the codec for the 50,000-token byte-level BPE vocabulary."""
    return BytePairCodec(
        spark,
        Vocabulary.from_file(
            resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
        ),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the model's context window."""
    vocabulary_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    counts = count_tokens(read_documents(spark, data_dir), vocabulary_path, cache_dir)
    return counts.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} as over_limit")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality rule metrics and results; ``base_failed`` flags texts that are too short or too repetitive."""
    results = QualityRules().judge(read_documents(spark, data_dir))
    return results.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(broken_rules, array('words', 'repeated_word_share')) as base_failed",
        "kept",
        "array_join(broken_rules, ',') as broken_rules",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest of the well-formed values."""
    detections = pii.default_model(spark).find(read_documents(spark, data_dir))
    return _build_span_report(
        detections,
        "span.is_standard",
        [generator.kind for generator in STANDARD_GENERATORS],
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    plan = TRAINING_MIX.plan(read_documents(spark, data_dir))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on 80% of the documents."""
    return InterpolatedModel().score(
        read_documents(spark, data_dir), held_out="crc32(string(doc_id)) % 5 = 1"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality, using a classifier fit on the unlabeled corpus."""
    docs = read_documents(spark, data_dir)
    return QualityClassifier.fit(docs).score(docs)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests to verify that tokenization is reproducible and lossless."""
    codec = load_byte_pair_codec(spark, tokenizer_dir)
    return codec.tokenize(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        expr("sha2(array_join(cast(token_ids as array<string>), ' '), 256)").alias(
            "ids_sha256"
        ),
        sha2(codec.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans containing secrets in each document, with counts and a digest of the generic rule matches."""
    detections = find_secrets(read_documents(spark, data_dir))
    return _build_span_report(
        detections,
        f"span.rule < {len(GENERIC_RULES)}",
        [rule.kind for rule in GENERIC_RULES],
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 85% on four-word shingles."""
    return JaccardJoin(shingle_words=4, threshold=0.85).groups(
        read_documents(spark, data_dir)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-byte MinHash fingerprint of each document for estimating pairwise similarity."""
    return MinHash().fingerprints(read_documents(spark, data_dir))


def _build_span_report(
    detections: DataFrame, basic_predicate: str, basic_kinds: Sequence[str]
) -> DataFrame:
    return detections.selectExpr(
        "*", f"filter(spans, span -> {basic_predicate}) as basic"
    ).selectExpr(
        "doc_id",
        *(f"{count_spans_of_kind('basic', kind)} as n_{kind}" for kind in basic_kinds),
        f"sha2({format_spans('basic')}, 256) as base_sha256",
        f"{format_spans('spans')} as spans",
    )
