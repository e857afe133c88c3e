"""DuckDB reference queries over ``documents`` for validating the exact corpus plans on small corpora.

The queries follow the operators' specifications, not their implementations, and assume one text per ``doc_id``.
"""

from __future__ import annotations

from playlens.llm.corpus import WORD

_WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), '{WORD}')"

# Blocking key: lines of ten or more characters within edit distance 1 share a five-character prefix or suffix.
DEDUPLICATED_LINES_SQL = f"""
WITH split AS (
    SELECT DISTINCT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text != ''
), lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id NULLS LAST, line_no) AS place
    FROM (SELECT doc_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM split)
), firsts AS (
    SELECT line, length(line) AS size, min(place) AS place FROM lines WHERE regexp_matches(line, '{WORD}') GROUP BY line
), ends AS (
    SELECT *, unnest([left(line, 5), right(line, 5)]) AS tip FROM firsts WHERE size >= 10
), edits AS (
    SELECT a.place, a.line, b.line AS earlier, greatest(a.size, b.size) - 1 AS untouched,
           unnest(range(greatest(a.size, b.size))) AS head
    FROM ends a JOIN ends b ON a.tip = b.tip AND a.place > b.place AND abs(a.size - b.size) <= 1
), originals AS (
    SELECT place FROM firsts
    EXCEPT
    SELECT place FROM edits
    WHERE left(line, head) = left(earlier, head) AND right(line, untouched - head) = right(earlier, untouched - head)
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (stays), '') AS text,
           count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_removed
    FROM (SELECT *, place IN (FROM originals) OR NOT regexp_matches(line, '{WORD}') AS stays FROM lines)
    GROUP BY doc_id
)
SELECT d.doc_id, coalesce(c.text, d.text) AS text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents d LEFT JOIN cleaned c ON d.doc_id IS NOT DISTINCT FROM c.doc_id
"""

DEDUPLICATED_PASSAGES_SQL = """
WITH encoded AS (
    SELECT DISTINCT doc_id, encode(text) AS bytes FROM documents
), passages AS (
    SELECT doc_id, pos, bytes[pos + 1 : pos + 100] AS passage
    FROM (SELECT *, unnest(range(octet_length(bytes))) AS pos FROM encoded)
), judged AS (
    SELECT doc_id, pos, hex(passage[1:1]) AS byte,
           octet_length(passage) = 100
           AND row_number() OVER (PARTITION BY passage ORDER BY doc_id NULLS LAST, pos) > 1 AS repeats
    FROM passages
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY pos ROWS 99 PRECEDING) AS goes FROM judged
), cut AS (
    SELECT doc_id, count(*) AS n_bytes, count(*) FILTER (goes) AS n_removed,
           count(*) FILTER (goes AND NOT continues) AS n_spans,
           string_agg(byte, '' ORDER BY pos) FILTER (NOT goes) AS kept
    FROM (SELECT *, lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY pos) AS continues FROM covered)
    GROUP BY doc_id
)
SELECT d.doc_id, coalesce(n_bytes, 0) AS n_bytes, coalesce(n_removed, 0) AS n_removed, coalesce(n_spans, 0) AS n_spans,
       sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM documents d LEFT JOIN cut c ON d.doc_id IS NOT DISTINCT FROM c.doc_id
"""

# The columns of ``quality_verdicts`` that do not depend on the learned rules.
BASE_QUALITY_SQL = f"""
WITH split AS (
    SELECT DISTINCT doc_id, coalesce(text, '') AS content, {_WORDS_SQL} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '{WORD}')] AS lines
    FROM documents
), triples AS (
    SELECT doc_id, pos, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS triple
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS pos, unnest(words) AS word FROM split)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY pos)
), repeated AS (
    SELECT doc_id, pos FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT pos) AS n_repeat_words
    FROM (SELECT doc_id, unnest([pos, pos + 1, pos + 2]) AS pos FROM repeated) GROUP BY doc_id
), counted AS (
    SELECT d.doc_id, len(words) AS n_words,
           length(content) - length(regexp_replace(content, '{WORD}', '', 'g')) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM documents d JOIN split s ON d.doc_id IS NOT DISTINCT FROM s.doc_id
    LEFT JOIN covered c ON d.doc_id IS NOT DISTINCT FROM c.doc_id
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM counted
"""

# The columns of ``source_mix`` that do not depend on random sampling. Sources hit their caps in order of size / weight
# (water-filling), and words per unit of weight are maximized when exactly the capped sources are excluded.
SOURCE_TARGETS_SQL = f"""
WITH sized AS (
    SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filling - source_size))
           / (sum(weight) OVER () - (sum(weight) OVER filling - weight)) AS words_per_weight
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, source)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(words_per_weight) FROM levels)) AS target
FROM sized d JOIN sources s ON d.source IS NOT DISTINCT FROM s.source
"""
