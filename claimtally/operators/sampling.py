"""Random sampling of coded lines for quick validity estimates and manual review."""

from pyspark.sql import DataFrame

from claimtally.functions.expressions import to_sql_literals, alias_exprs, ratio
from claimtally.functions.fields import ALL_FIELDS
from claimtally.operators.code_lookup import get_invalid_code_occurrences
from claimtally.operators.groups import CLAIM_LINE_KEY, all_not_null
from claimtally.operators.joins import lookup_join, union_by_name
from claimtally.operators.ranking import top_n_per_group
from claimtally.operators.validity import aggregate_by_status
from claimtally.sources.code_lists import CodeLists

# Target input lines per task. Buffering and sorting their candidates takes far more memory than the raw size suggests.
LINES_PER_TASK = 500_000


def estimate_validity(
    lines: DataFrame, code_lists: CodeLists, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Estimate each field's validity rate from a random ``fraction`` of the lines; unsampled fields are still listed."""
    totals = aggregate_by_status(lines.sample(fraction, seed), code_lists, ())
    field_names = to_sql_literals(field.name for field in ALL_FIELDS)
    all_fields = lines.sparkSession.sql(
        f"select explode(array({field_names})) as field_name"
    )
    agg_exprs = alias_exprs(
        sampled_lines="coalesce(sum(applicable_claim_lines), 0)",
        sampled_valid="coalesce(sum(valid_claim_lines), 0)",
        valid_rate_estimate=ratio(
            "sum(valid_claim_lines)", "sum(applicable_claim_lines)"
        ),
    )
    return union_by_name(totals, all_fields).groupBy("field_name").agg(*agg_exprs)


def sample_invalid_lines(
    lines: DataFrame, code_lists: CodeLists, size: int = 25, seed: int = 1
) -> DataFrame:
    """Uniformly sample up to ``size`` distinct invalid lines per data source and field.

    Lines are ranked by a content hash, so row order and duplicates do not affect the sample.
    """
    strata_cols = ("data_source", "field_name")
    line_cols = ("claim_id", "claim_line_number", "code")
    invalid_codes = get_invalid_code_occurrences(
        lines.filter(all_not_null(CLAIM_LINE_KEY)), code_lists, CLAIM_LINE_KEY
    )
    num_partitions = max(
        lines.count() // LINES_PER_TASK,
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    candidates = (
        invalid_codes.select(*strata_cols, *line_cols)
        .repartition(num_partitions, *strata_cols, *line_cols)
        .distinct()
    )
    counts = candidates.groupBy(*strata_cols).agg(*alias_exprs(candidates="count(*)"))
    order_by = f"xxhash64({seed}, {', '.join(strata_cols + line_cols)}), {', '.join(line_cols)}"
    return lookup_join(
        top_n_per_group(candidates, strata_cols, order_by, size, "draw"),
        counts,
        strata_cols,
    ).select(*strata_cols, "draw", *line_cols, "candidates")
