"""Reference SQL (DuckDB dialect) for the title index."""

TERM_INDEX_SQL = """
WITH d AS (SELECT DISTINCT song_id, title FROM song_catalog),
t AS (SELECT song_id, list_filter(regexp_split_to_array(lower(title), '\\s+'), lambda x: x <> '')
             AS toks FROM d),
p AS (SELECT song_id, toks[i] AS term, CAST(i - 1 AS INTEGER) AS position
      FROM t, range(1, len(toks) + 1) r(i))
SELECT term, song_id, list_sort(list(position)) AS positions FROM p
WHERE term NOT IN ('a', 'an', 'and', 'at', 'of', 'the', 'to')
GROUP BY term, song_id
"""

UNMATCHED_TITLE_SEARCH_SQL = r"""
WITH asked AS (SELECT DISTINCT song FROM listen_log WHERE page = 'NextSong' AND song IS NOT NULL
                 AND song NOT IN (SELECT title FROM song_catalog WHERE title IS NOT NULL)),
a AS (SELECT song, ' ' || trim(regexp_replace(lower(song), '\s+', ' ', 'g')) || ' ' AS line FROM asked),
c AS (SELECT DISTINCT song_id, title, ' ' || trim(regexp_replace(lower(title), '\s+', ' ', 'g')) || ' ' AS line
      FROM song_catalog)
SELECT song, song_id, title FROM a JOIN c ON contains(c.line, a.line) WHERE trim(a.line) <> ''
"""
