"""Reference SQL (DuckDB dialect) for the access-log questions."""

_P = (r"""'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)'""")


def _g(i: int) -> str:
    return f"regexp_extract(value, {_P}, {i})"


ACCESS_LOG_TABLE_SQL = f"""
SELECT {_g(1)} AS host, {_g(2)} AS client_identd, {_g(3)} AS user_id,
       timezone('UTC', strptime({_g(4)}, '%d/%b/%Y:%H:%M:%S %z')) AS date_time,
       {_g(5)} AS method, {_g(6)} AS endpoint, {_g(7)} AS protocol,
       CAST({_g(8)} AS INTEGER) AS response_code,
       CASE WHEN {_g(9)} = '-' THEN 0 ELSE CAST({_g(9)} AS BIGINT) END AS content_size
FROM access_lines
WHERE regexp_matches(value, {_P}) AND regexp_matches({_g(9)}, '^(-|\\d+)$')
"""

ACCESS_LOG_CSV_EXPORT_SQL = ACCESS_LOG_TABLE_SQL

COUNT_BAD_RECORDS_SQL = f"""
SELECT CAST(COUNT(*) FILTER (WHERE NOT (regexp_matches(value, {_P})
                                         AND regexp_matches({_g(9)}, '^(-|\\d+)$'))) AS BIGINT)
           AS bad_lines,
       CAST(COUNT(*) AS BIGINT) AS total_lines
FROM access_lines
"""

ACCESS_LOG_TOP_HOSTS_SQL = f"""
SELECT host, CAST(COUNT(*) AS BIGINT) AS requests FROM ({ACCESS_LOG_TABLE_SQL})
GROUP BY host ORDER BY requests DESC, host LIMIT 10
"""

ACCESS_LOG_TOP_ENDPOINTS_SQL = f"""
SELECT endpoint, CAST(COUNT(*) AS BIGINT) AS requests FROM ({ACCESS_LOG_TABLE_SQL})
GROUP BY endpoint ORDER BY requests DESC, endpoint LIMIT 10
"""

ACCESS_LOG_LARGEST_SQL = f"""
SELECT endpoint, content_size FROM ({ACCESS_LOG_TABLE_SQL})
ORDER BY content_size DESC NULLS LAST, endpoint LIMIT 10
"""

ACCESS_LINE_COUNTS_SQL = """
SELECT value AS line, CAST(COUNT(*) AS BIGINT) AS n FROM access_lines GROUP BY value
"""
