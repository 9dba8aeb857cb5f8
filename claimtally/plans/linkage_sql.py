"""Equivalent DuckDB queries for the jobs in :mod:`claimtally.plans.linkage`."""

from claimtally.plans.shared_sql import total

CLAIM_ADJUSTMENT_CHAINS = f"""
with recursive claims as materialized (
    select data_source, claim_id, min(replaces_claim_id) filter (replaces_claim_id <> '') as pointer,
        {total("paid_amount")} as paid
    from input_medical_claim where data_source is not null and claim_id is not null group by all
),
descent as (
    select data_source, claim_id, paid, claim_id as root_claim_id, 0 as depth, pointer is null as is_complete
    from claims c
    where not exists (select 1 from claims p where p.data_source = c.data_source and p.claim_id = c.pointer)
    union all
    select c.data_source, c.claim_id, c.paid, root_claim_id, depth + 1, is_complete
    from descent d join claims c on c.data_source = d.data_source and c.pointer = d.claim_id
)
select data_source, claim_id, root_claim_id, depth,
    case when is_complete then 'complete' when not is_complete then 'broken' else 'cycle' end as chain_status,
    (sum(d.paid) over (partition by data_source, root_claim_id))::decimal(28,2) as chain_paid
from claims left join descent d using (data_source, claim_id)"""

# Label propagation, seeded from nodes smaller than all their neighbours. Each node takes the minimum label it receives.
_CONNECTED_COMPONENTS_CTES = """
edges as materialized (select a, b from links union select b, a from links),
reach(node, label) as (
    select a, a from edges group by a having a <= min(b)
    union
    select b, label from reach join edges on a = node where label < b
),
labels as (select node, min(label) as label from reach group by all)"""

PERSON_IDENTITY_CLUSTERS = f"""
with recursive links(a, b) as (
    select person_id, min(person_id) over (partition by data_source, member_id) from member_months
    where person_id is not null and data_source is not null and member_id <> ''
),
{_CONNECTED_COMPONENTS_CTES}
select *, count(*) over (partition by cluster_id) as cluster_size
from (
    select distinct person_id, coalesce(label, person_id) as cluster_id
    from member_months left join labels on node = person_id where person_id is not null
)"""

PROVIDER_AFFILIATION_GROUPS = f"""
with recursive links(a, b) as (
    select billing_npi, rendering_npi from input_medical_claim
    where billing_npi in (select npi from provider_registry) and rendering_npi in (select npi from provider_registry)
),
{_CONNECTED_COMPONENTS_CTES}
select npi, group_npi, count(*) over whole as group_size, (sum(billed) over whole)::bigint as group_lines
from (
    select npi, coalesce(label, npi) as group_npi,
        (select count(*) from input_medical_claim where billing_npi = npi) as billed
    from provider_registry left join labels on node = npi
)
window whole as (partition by group_npi)"""
