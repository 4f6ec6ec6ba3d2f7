"""DuckDB reference implementations of the queries expressible in SQL. Brute force, for tests on small tables."""

from __future__ import annotations

from tillroll.llm.quality_rules import RATIOS, RULES, STOP_WORDS, QualityRule

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_STOP_WORDS = ", ".join(
    f"'{word}', '{word.capitalize()}'" for word in sorted(STOP_WORDS)
)


def _rule_violation_sql(rule: QualityRule) -> str:
    value = (
        "{} / nullif({}, 0)".format(*RATIOS[rule.measure])
        if rule.measure in RATIOS
        else rule.measure
    )
    predicates = [
        f"{value} {op} {limit}::DOUBLE"
        for op, limit in (("<", rule.low), (">", rule.high))
        if limit
    ]
    return f"CASE WHEN n_words >= {rule.from_words} AND ({' OR '.join(predicates)}) THEN '{rule.measure}' END"


QUALITY_VERDICTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format("text")} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM words
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeated) GROUP BY doc_id
), counted AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(text, '[^\p{{L}}\x20\x09-\x0D\p{{M}}]')) AS n_non_letters,
           len(regexp_extract_all(text, '\p{{Lu}}')) AS n_capitals,
           len(list_filter(words, lambda word: list_contains([{_STOP_WORDS}], word))) AS n_stop_words,
           len(list_filter(list_zip(words, words[2:]), lambda pair: pair[1] = pair[2])) AS n_stutters,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '^\s*[-*•‣◦]\s'))) AS n_bullet_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$'))) AS n_ellipsis_lines
    FROM split LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',', {", ".join(map(_rule_violation_sql, RULES))}) AS failed_rules FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, {_WORDS.format(_LOWER)} AS words FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sharing AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM sharing JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

REPEAT_FREE_DIGESTS_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents)
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER twenty AS run
    FROM words
    WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER twenty = 20
), later AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place, true AS gone FROM later
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

BENCHMARK_LEAKS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, is_item, id,
           regexp_extract_all(lower(text), '[^\x20\x09-\x0D[:punct:]]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT DISTINCT true, item_id, text FROM benchmark)
         AS both_tables(is_item, id, text)
), words AS (
    SELECT text_no, is_item, id, width, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts, (SELECT DISTINCT least(len(words), 5) AS width FROM texts WHERE is_item AND len(words) > 0)
    WHERE NOT is_item OR width = least(len(words), 5)
), shingles AS (
    SELECT DISTINCT text_no, is_item, id, string_agg(word, ' ') OVER run AS shingle
    FROM words
    WINDOW run AS (PARTITION BY text_no, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
    QUALIFY count(*) OVER run = width
), items AS (
    SELECT *, count(*) OVER (PARTITION BY text_no) AS item_shingles FROM shingles WHERE is_item
)
SELECT docs.id AS doc_id, items.id AS item_id, count(*) AS shared_shingles, item_shingles,
       count(*) / item_shingles AS containment
FROM shingles docs JOIN items USING (shingle)
WHERE NOT docs.is_item
GROUP BY docs.text_no, docs.id, items.text_no, items.id, item_shingles
HAVING containment >= 0.8::DOUBLE
"""
