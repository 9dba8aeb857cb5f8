"""Test provider lookups when the registry is too large to broadcast unpacked."""

import pytest

from claimtally.operators.provider_lookup import with_provider_attributes
from claimtally.sources.workspace import materialize
from tests.comparison import assert_same_rows, rows_of


@pytest.mark.parametrize(
    ("broadcast_bytes", "is_shuffled"), [(20_000, False), (0, True)]
)
def test_avoids_shuffle_when_packed_registry_can_be_broadcast(
    spark, configure, monkeypatch, broadcast_bytes, is_shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("claimtally.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("claimtally.operators.provider_lookup.SHELVES", 7)
    # All identifiers are synthetic.
    entries = [(f"{i:010d}", i % 3 or None, i) for i in range(500)]
    entries += [("9999999999", 1, 2), ("clinic", 3, 4), ("0000000008", 5, 6)]
    npis = [
        "0000000003",
        "0000000008",
        "0000000499",
        "0000000500",
        "9999999999",
        "clinic",
        "3",
        " 000000003",
        "",
        None,
    ]
    registry_df = materialize(
        spark.createDataFrame(entries, "npi string, kind long, specialty long")
    )
    lines_df = spark.createDataFrame([(npi,) for npi in npis], "biller string")
    enriched_df = with_provider_attributes(
        lines_df, registry_df, ["biller"], materialize
    )
    expected = [
        row
        for npi in npis
        for row in [entry for entry in entries if entry[0] == npi]
        or [(npi, None, None)]
    ]
    assert_same_rows(rows_of(enriched_df), expected)
    assert (
        "hashpartitioning"
        in enriched_df._jdf.queryExecution().executedPlan().toString()
    ) == is_shuffled
