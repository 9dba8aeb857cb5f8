"""Tests for joining annotations to documents when the annotations are too large to broadcast."""

from collections import Counter

import pytest

from claimtally.llm.documents import ROW_KEY, TEXT_HASH, Annotated
from tests.comparison import rows_of


@pytest.mark.parametrize("hot_id", ["0", "null"])
def test_join_distributes_skewed_key_across_partitions(
    spark, configure, monkeypatch, hot_id
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr("claimtally.operators.joins.BROADCAST_BYTES", 0)
    docs = spark.range(12_000, numPartitions=16).selectExpr(
        f"int(if(id % 3 = 0, {hot_id}, id)) as doc_id",
        "if(id % 3 = 0, 'hot', string(id)) as text",
        "'mine' as key",
    )
    join_key_exprs = ("bigint(doc_id) as doc_id", f"{TEXT_HASH} as text_hash")
    annotations_df = (
        docs.filter("text in ('hot', '1')")
        .selectExpr(*join_key_exprs, "text as remark")
        .distinct()
    )

    annotated = Annotated.join(docs, annotations_df, ROW_KEY)
    assert annotated.rows.columns == [*docs.columns, annotated.column]
    rows = rows_of(
        annotated.rows.selectExpr(annotated.field("remark"), "spark_partition_id()")
    )
    assert Counter(remark for remark, _ in rows) == {"hot": 4000, "1": 1, None: 7999}
    assert (
        max(
            Counter(
                partition_id for remark, partition_id in rows if remark == "hot"
            ).values()
        )
        <= 4000 / 4
    )
