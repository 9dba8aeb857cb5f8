"""Equivalent DuckDB queries for the jobs in ``jobs`` that can be expressed entirely in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents
), shingles as (
    select distinct doc_id, shingle
    from (
        select doc_id, unnest([array_to_string(words[i:i + 3], ' ') for i in range(1, greatest(len(words) - 2, 2))])
            as shingle
        from worded where len(words) > 0
    )
), sizes as (
    select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by doc_id
), shared as (
    select x.doc_id as a, y.doc_id as b, count(*) as n from shingles x join shingles y using (shingle) group by all
), links as (
    select a, b from shared join sizes x on x.doc_id = a join sizes y on y.doc_id = b
    where 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), reached as (
    select doc_id, doc_id as other from documents
    union
    select doc_id, b from reached join links on other = a
)
select doc_id, n_shingles, min(other) as component_id from sizes join reached using (doc_id) group by all
"""
