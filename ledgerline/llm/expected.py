"""DuckDB reference queries that independently validate the reports expressible in SQL.

Each query is a brute-force implementation that runs on views named after the input tables.
"""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _words(pattern: str) -> str:
    return f"coalesce(regexp_extract_all({_ascii_lower_sql('text')}, '{pattern}'), [])"


_BARE_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SPACED_WORDS = _words(r"[^\x20\x09-\x0D]+")
_LINE_KEY = _ascii_lower_sql(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

FREQUENT_LINES = f"""
with lines as (
    select *, {_LINE_KEY} as key
    from (select doc_id, unnest(parts) as line, generate_subscripts(parts, 1) as line_no
          from (select doc_id, string_split(coalesce(text, ''), chr(10)) as parts from documents))
), keys as (
    select key, key != '' and count(distinct doc_id) >= 10 as is_frequent from lines group by key
)
select doc_id, count(*) as n_lines, count(*) filter (is_frequent) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by line_no) filter (not is_frequent), ''))
           as kept_sha256
from lines join keys using (key)
group by doc_id
"""

BENCHMARK_CONTAMINATION = f"""
with docs as (
    select doc_id, {_BARE_WORDS} as words from documents
), windows as (
    select item_id::text as item_id, words[start : start + 12] as words
    from (select *, unnest(range(1, greatest(len(words) - 11, 2))) as start
          from (select item_id, {_BARE_WORDS} as words from benchmark) where len(words) > 0)
), hits as (
    select doc_id, item_id, unnest(range(start, start + width)) as word_no
    from (select doc_id, start, width, words[start : start + width - 1] as words
          from (select *, generate_subscripts(words, 1) as start from docs)
          join (select distinct len(words) as width from windows)
          on start + width <= len(words) + 1)
    join windows using (words)
)
select doc_id, n_words, count(distinct word_no) as n_hit, count(distinct item_id) as n_items,
       sha256(coalesce(string_agg(distinct item_id, ',' order by item_id), '')) as items_sha256,
       n_hit > 0 and 20 * n_hit >= n_words as contaminated
from (select doc_id, len(words) as n_words from docs) left join hits using (doc_id)
group by doc_id, n_words
"""

NEAR_DUPLICATES = f"""
with recursive shingles as (
    select distinct doc_id, array_to_string(words[start : start + 4], ' ') as shingle
    from (select doc_id, words, unnest(range(1, greatest(len(words) - 3, 2))) as start
          from (select doc_id, {_SPACED_WORDS} as words from documents) where len(words) > 0)
), sizes as (
    select doc_id, count(shingle) as n_shingles
    from documents left join shingles using (doc_id) group by doc_id
), links as (
    select a, b
    from (select one.doc_id as a, other.doc_id as b, count(*) as shared
          from shingles one join shingles other using (shingle) group by all)
    join sizes of_a on of_a.doc_id = a join sizes of_b on of_b.doc_id = b
    where 100 * shared >= 85 * (of_a.n_shingles + of_b.n_shingles - shared)
), reach as (
    select doc_id, doc_id as reached from documents
    union
    select doc_id, b from reach join links on a = reached
)
select doc_id, n_shingles, min(reached) as component_id, doc_id = component_id as kept
from sizes join reach using (doc_id)
group by doc_id, n_shingles
"""
