"""Tests for MinHash fingerprints, validated against exact Jaccard similarity."""

import numpy as np
import pytest

from claimtally.llm.documents import read_documents
from claimtally.llm.fingerprints import MinHash, to_hex
from tests.comparison import rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, shingle_set


@pytest.mark.parametrize(("bits", "worst_error"), [(1, 0.08), (4, 0.05), (16, 0.05)])
def test_estimates_are_unbiased_for_short_and_long_texts(spark, bits, worst_error):
    def build_text(pair_id, start, num_words):
        return " ".join(f"w{pair_id}-{i}" for i in range(start, start + num_words))

    cases = [
        (num_words, int((num_words - 4) * shift_ratio))
        for num_words in (12, 60, 900)
        for shift_ratio in (0, 0.25, 0.5, 1)
    ]
    pairs = [
        (build_text(pair_id, 0, num_words), build_text(pair_id, shift, num_words))
        for num_words, shift in cases
        for pair_id in range(30)
    ]
    minhash = MinHash(bits=bits)
    fingerprints_df = spark.createDataFrame(pairs, "a string, b string").select(
        *(minhash.fingerprint(c).alias(c) for c in "ab")
    )
    estimates = np.array(
        rows_of(fingerprints_df.select(minhash.likeness("a", "b")))
    ).reshape(len(cases), -1)

    shingle_sets = [(shingle_set(a, 5), shingle_set(b, 5)) for a, b in pairs]
    errors = estimates - np.array(
        [len(a & b) / len(a | b) for a, b in shingle_sets]
    ).reshape(estimates.shape)
    assert estimates.min() >= 0 and (estimates[::4] == 1).all()
    assert np.abs(errors.mean(axis=1)).max() < worst_error / 2
    assert np.sqrt((errors**2).mean(axis=1)).max() < worst_error


def test_fingerprints_match_iff_shingle_sets_match(spark, odd_dir):
    docs = read_documents(spark, odd_dir)
    fingerprints = rows_of(
        docs.select("text", MinHash().fingerprint("text").alias("bins")).select(
            "text", to_hex("bins")
        )
    )
    assert all(len(bytes.fromhex(hex_digest)) == 128 for _, hex_digest in fingerprints)
    distinct_pairs = {
        (shingle_set(text, 5), hex_digest) for text, hex_digest in fingerprints
    }
    assert (
        len(distinct_pairs)
        == len({shingles for shingles, _ in distinct_pairs})
        == len({hex_digest for _, hex_digest in distinct_pairs})
    )
    assert MinHash().fingerprints(docs).count() == len(EDGE_CASE_ROWS)


def test_handles_empty_input_and_rejects_invalid_config(spark, empty_dir):
    assert MinHash().fingerprints(read_documents(spark, empty_dir)).collect() == []
    with pytest.raises(ValueError, match="bits"):
        MinHash(bins=10)
