"""SQL statements (DuckDB dialect) of what the keyed queries return, used by the tests.

Each constant reads the input tables as views named after them.
"""

DISTINCT_KEYS = "SELECT DISTINCT key FROM key_values"

COUNT_BY_KEY = "SELECT key, count(*) AS n FROM key_values GROUP BY key"

GROUP_ORDERED_VALUES = """
SELECT key, list(sort_value ORDER BY sort_value) AS "values", count(*) AS n
FROM key_values WHERE sort_value IS NOT NULL GROUP BY key
"""

GROUP_FIRST_ROW = """
SELECT key, kv_id, sort_value, value FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY sort_value, kv_id) AS rn
  FROM key_values WHERE sort_value IS NOT NULL) WHERE rn = 1
"""

KEY_COUNT_AND_HEAD = """
SELECT key, count(*) AS n, min(sort_value) AS head,
       count(*) FILTER (WHERE sort_value = m) AS n_at_head
FROM (SELECT *, min(sort_value) OVER (PARTITION BY key) AS m FROM key_values)
GROUP BY key
"""

KEY_EXTREMES = """
SELECT key, min(sort_value) AS min_value, max(sort_value) AS max_value,
       count(*) FILTER (WHERE sort_value = lo) AS n_min,
       count(*) FILTER (WHERE sort_value = hi) AS n_max,
       count(*) FILTER (WHERE sort_value IS NULL) AS n_null
FROM (SELECT *, min(sort_value) OVER (PARTITION BY key) AS lo,
             max(sort_value) OVER (PARTITION BY key) AS hi FROM key_values)
GROUP BY key
"""

ORDERED_VALUES_WITH_RANK = """
SELECT kv_id, key, sort_value,
       rank() OVER (PARTITION BY key ORDER BY sort_value) AS rank,
       count(*) OVER (PARTITION BY key) AS group_size
FROM key_values WHERE sort_value IS NOT NULL
"""

KEY_VALUE_DEDUP = """
SELECT kv_id, any_value(key) AS key, any_value(sort_value) AS sort_value, any_value(value) AS value,
       any_value(src_file) AS src_file, any_value(emitted_at) AS emitted_at, count(*) AS n_copies
FROM key_values GROUP BY kv_id
"""

DISTINCT_KEYS_PER_FILE = """
SELECT src_file, sum(c) AS n_rows, count(*) AS n_keys, max(c) / sum(c) AS hot_share
FROM (SELECT src_file, key, count(*) AS c FROM key_values GROUP BY src_file, key)
GROUP BY src_file
"""

# Unicode White_Space characters, for trimming keys like Java's \p{IsWhite_Space}.
_WS = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

KEY_VARIANT_GROUPS = f"""
WITH k AS (SELECT key FROM key_values UNION ALL SELECT key FROM seller_records),
c AS (SELECT key, count(*) AS n FROM k GROUP BY key),
g AS (SELECT lower(regexp_replace(regexp_replace(key, '^{_WS}+', ''), '{_WS}+$', '')) AS norm,
             list(key ORDER BY encode(key)) AS variants, sum(n) AS n_rows FROM c GROUP BY 1)
SELECT norm, variants, n_rows FROM g WHERE len(variants) >= 2
"""

SINK_KEY_VALUE_TEXT = """
SELECT key, CAST(count(*) AS VARCHAR) AS value, key || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM key_values GROUP BY key
"""

SINK_RUN_DIRECTORY = """
SELECT r.run_id, c.key, c.n FROM (SELECT key, count(*) AS n FROM key_values GROUP BY key) c,
  (VALUES (1767225600000::BIGINT), (1767225600001::BIGINT)) r(run_id)
"""

APPROX_HEAVY_KEYS_EXACT = """
SELECT key, count(*) AS n_est FROM key_values GROUP BY key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM key_values)
"""
