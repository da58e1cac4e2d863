"""DuckDB reference implementations of the corpus queries that can be expressed in SQL.

These use brute-force, all-pairs comparisons, so they are only suitable for validating small tables.
"""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Label each node in the symmetric edge list `links` with the smallest id reachable from it.
_CONNECTED_COMPONENTS_CTE = """
reach(id, reached) as (
    select one, one from links
    union
    select links.one, reach.reached from links join reach on links.other = reach.id
),
components as (select id, min(reached) as component_id from reach group by id)
"""

EXACT_DUPLICATES = r"""
with contents as (
    select doc_id, length(coalesce(text, '')) as length,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as content
    from documents
)
select doc_id, first(doc_id) over best as keep_id,
    count(*) over (partition by content) as group_size,
    row_number() over best = 1 as kept, sha256(content) as text_sha256
from contents
window best as (partition by content order by length desc, doc_id nulls last)
"""

NEAR_DUPLICATES = f"""
with recursive words as (select doc_id, {_WORDS_SQL.format(_LOWERCASE_SQL)} as words from documents),
shingles as (
    select distinct doc_id,
        unnest([array_to_string(words[i:i + 1], ' ') for i in range(1, greatest(len(words), 2))])
            as shingle
    from words where len(words) > 0
),
sizes as (select doc_id, count(*) as n_shingles from shingles group by doc_id),
common as (
    select a.doc_id as one, b.doc_id as other, count(*) as n
    from shingles a join shingles b using (shingle) where a.doc_id <> b.doc_id group by all
),
links as materialized (
    select one, other
    from common join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
),
{_CONNECTED_COMPONENTS_CTE}
select doc_id, coalesce(n_shingles, 0) as n_shingles,
    coalesce(components.component_id, doc_id) as component_id,
    coalesce(components.component_id, doc_id) = doc_id as kept
from documents left join sizes using (doc_id) left join components on id = doc_id
"""

REPEATED_LINES = rf"""
with split as (select doc_id, string_split(coalesce(text, ''), chr(10)) as lines from documents),
lines as (
    select doc_id, unnest(lines) as text, generate_subscripts(lines, 1) as line_no from split
),
keyed as (
    select *, regexp_replace({_LOWERCASE_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') as key
    from lines
),
judged as (
    select *, length(key) >= 10 and doc_id > min(doc_id) over (partition by key) as dropped
    from keyed
)
select doc_id, count(*) as n_lines, count(*) filter (dropped) as n_dropped,
    sha256(coalesce(string_agg(text, chr(10) order by line_no) filter (not dropped), ''))
        as kept_sha256
from judged group by doc_id
"""
