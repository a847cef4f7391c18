"""DuckDB versions of the corpus queries expressible in SQL. They compare words, not hashes, and require unique ids."""

_WORD = r"'[^\x20\x09-\x0D]+'"


def _shingles_sql(words: str) -> str:
    start_positions = (
        f"range(1, if(len({words}) = 0, 1, greatest(len({words}) - 3, 2)))"
    )
    return f"list_distinct([array_to_string({words}[i:i + 4], ' ') FOR i IN {start_positions}])"


_SIMILAR_SETS = """
    postings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    similar_sets AS (
        SELECT a.id AS one, b.id AS other
        FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.id <> b.id
        GROUP BY a.id, b.id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
    )"""

SUBSTRING_DEDUP = f"""
    WITH words AS (
        SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, {_WORD}) AS list FROM documents)
    ), windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
        QUALIFY count(*) OVER ahead = 50
    ), repeats AS (
        SELECT doc_id, place, 1 AS found FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
    ), marked AS (
        SELECT *, count(found) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS goes
        FROM words LEFT JOIN repeats USING (doc_id, place)
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE lowered AS (
        SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    ), sets AS (
        SELECT doc_id AS id, {_shingles_sql("words")} AS shingles
        FROM (SELECT doc_id, regexp_extract_all(text, {_WORD}) AS words FROM lowered)
    ), {_SIMILAR_SETS}, reachable (id, reached) AS (
        SELECT id, id FROM sets UNION SELECT id, other FROM reachable JOIN similar_sets ON one = reached
    )
    SELECT id AS doc_id, len(any_value(shingles)) AS n_shingles, min(reached) AS component_id
    FROM sets JOIN reachable USING (id) GROUP BY id"""

# Prefix filtering: a match is missing at most a quarter of a line's words, so the two must share one of their rarest words.
LINE_DEDUP = f"""
    WITH lines AS (
        SELECT *, row_number() OVER (ORDER BY doc_id, number) AS id
        FROM (
            SELECT doc_id, unnest(list) AS line, generate_subscripts(list, 1) AS number
            FROM (SELECT doc_id, string_split(text, chr(10)) AS list FROM documents)
        )
    ), sets AS (
        SELECT id, list_distinct(regexp_extract_all(line, {_WORD})) AS words FROM lines
    ), postings AS (
        SELECT id, len(words) AS size, unnest(words) AS word FROM sets
    ), rarest AS (
        SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY word) AS holders FROM postings)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY holders, word) <= size // 4 + 1
    ), candidates AS (
        SELECT DISTINCT a.id AS one, b.id AS other FROM rarest a JOIN rarest b ON a.word = b.word AND b.id < a.id
        WHERE 100 * least(a.size, b.size) >= 75 * greatest(a.size, b.size)
    ), repeats AS (
        SELECT one FROM candidates JOIN sets a ON a.id = one JOIN sets b ON b.id = other
        WHERE 175 * len(list_intersect(a.words, b.words)) >= 75 * (len(a.words) + len(b.words))
    ), shortened AS (
        SELECT doc_id, count(*) FILTER (goes) AS removed,
               coalesce(string_agg(line, chr(10) ORDER BY id) FILTER (NOT goes), '') AS kept
        FROM (SELECT *, id IN (SELECT one FROM repeats) AS goes FROM lines) GROUP BY doc_id
    )
    SELECT doc_id, kept AS text, lang, source, length(kept) AS n_chars, coalesce(removed, 0) AS n_removed_lines
    FROM documents LEFT JOIN shortened USING (doc_id)"""
