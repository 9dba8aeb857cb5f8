"""Record linkage for claim adjustment chains, persons with shared member IDs and affiliated providers."""

from pyspark.sql import DataFrame

from claimtally.functions.expressions import to_money, alias_exprs
from claimtally.operators.graphs import find_chain_roots, find_connected_components
from claimtally.operators.groups import CLAIM_KEY, all_not_null
from claimtally.operators.joins import find_hot_keys, salted_join, union_by_name
from claimtally.sources.workspace import SaveFn, materialize, scratch_space


def resolve_adjustment_chains(medical: DataFrame) -> DataFrame:
    """Resolve each claim to its root through ``replaces_claim_id`` and compute the chain's net paid amount.

    ``chain_status`` is ``complete``, ``broken`` (the root references a missing claim) or ``cycle``.
    """
    per_claim = medical.filter(all_not_null(CLAIM_KEY)).groupBy(
        *alias_exprs(node="claim_id"), "data_source"
    )
    agg_exprs = alias_exprs(
        parent="min(nullif(replaces_claim_id, ''))", paid_amount="sum(paid_amount)"
    )
    chain_key = ("root_claim_id", "data_source")
    with scratch_space(medical.sparkSession) as save:
        claims = save(per_claim.agg(*agg_exprs))
        existing_claims = claims.selectExpr("node as parent", "data_source")
        edges = salted_join(
            claims.filter("parent is not null"),
            existing_claims,
            ["parent", "data_source"],
            "left_semi",
        )
        roots = find_chain_roots(edges, ["data_source"], keep=save).selectExpr(
            "*", "true as has_parent"
        )
        resolved_claims = materialize(
            claims.join(roots, ["node", "data_source"], "left").selectExpr(
                "data_source",
                "node as claim_id",
                "if(has_parent, root, node) as root_claim_id",
                "cast(if(has_parent, depth, 0) as int) as depth",
                "has_parent is null and parent is not null as is_loose_end",
                "paid_amount",
            )
        )
    chains = (
        resolved_claims.filter("root_claim_id is not null")
        .groupBy(*chain_key)
        .agg(
            *alias_exprs(
                chain_status="if(any(is_loose_end), 'broken', 'complete')",
                chain_paid=to_money("sum(paid_amount)"),
            )
        )
    )
    return salted_join(resolved_claims, chains, chain_key).selectExpr(
        *CLAIM_KEY,
        "root_claim_id",
        "depth",
        "coalesce(chain_status, 'cycle') as chain_status",
        "chain_paid"
    )


def cluster_person_ids(member_months: DataFrame) -> DataFrame:
    """Cluster person IDs linked by shared member IDs within a data source; the smallest person ID is the cluster ID."""
    member_key = ("member_id", "data_source")
    with scratch_space(member_months.sparkSession) as save:
        memberships = save(
            member_months.filter("person_id is not null")
            .select("person_id", *member_key)
            .distinct()
        )
        valid_memberships = memberships.filter(
            "member_id <> '' and data_source is not null"
        )
        # Linking each person to one representative per member ID yields the same components as linking all pairs.
        member_ids = valid_memberships.groupBy(*member_key).agg(
            *alias_exprs(first_holder="min(person_id)", holders="count(*)")
        )
        edges = salted_join(
            valid_memberships, member_ids.filter("holders > 1"), member_key, "inner"
        ).filter("person_id <> first_holder")
        nodes = memberships.selectExpr("person_id as node", "0L as weight")
        clusters = _assign_clusters(
            nodes, edges.select("person_id", "first_holder"), save
        )
    return clusters.selectExpr(
        "node as person_id", "first_node as cluster_id", "size as cluster_size"
    )


def cluster_affiliated_providers(medical: DataFrame, providers: DataFrame) -> DataFrame:
    """Cluster registered providers that bill for one another; the smallest NPI is the group ID."""
    per_pair = medical.filter("billing_npi is not null").groupBy(
        "billing_npi", "rendering_npi"
    )
    with scratch_space(medical.sparkSession) as save:
        pairs = save(per_pair.agg(*alias_exprs(weight="count(*)")))

        def filter_registered(df: DataFrame, npi_col: str) -> DataFrame:
            bucket_count_expr = find_hot_keys(pairs, [npi_col])
            return salted_join(
                df,
                providers.select("npi").toDF(npi_col),
                [npi_col],
                "left_semi",
                bucket_count_expr,
            )

        billing_pairs = filter_registered(pairs, "billing_npi")
        edges = filter_registered(
            billing_pairs.filter("billing_npi <> rendering_npi"), "rendering_npi"
        )
        registered_nodes = providers.selectExpr("npi as node", "0L as weight")
        nodes = union_by_name(
            registered_nodes, billing_pairs.selectExpr("billing_npi as node", "weight")
        )
        clusters = _assign_clusters(
            nodes, edges.select("billing_npi", "rendering_npi"), save
        )
    return clusters.selectExpr(
        "node as npi",
        "first_node as group_npi",
        "size as group_size",
        "weight as group_lines",
    )


def _assign_clusters(nodes: DataFrame, edges: DataFrame, save: SaveFn) -> DataFrame:
    """Return each distinct ``node`` with its connected component's ``first_node``, ``size`` and total ``weight``."""
    labelled = materialize(
        union_by_name(nodes, find_connected_components(edges, keep=save))
        .groupBy("node")
        .agg(*alias_exprs(component="max(component)", weight="sum(weight)"))
    )
    connected = labelled.filter("component is not null")
    clusters = connected.groupBy("component").agg(
        *alias_exprs(first_node="min(node)", size="count(*)", weight="sum(weight)")
    )
    singletons = labelled.filter("component is null").selectExpr(
        "node", "node as first_node", "1L as size", "weight"
    )
    return union_by_name(
        singletons,
        salted_join(connected.drop("weight"), clusters, ["component"]).drop(
            "component"
        ),
    )
