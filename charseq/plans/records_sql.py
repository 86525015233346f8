"""SQL statements (DuckDB dialect) of what some record-table queries return, used by the tests.

Each constant reads the input tables as views named after them.
"""

RECORDS_PER_KEY = """
SELECT key, count(*) AS n, count(DISTINCT file_id) AS n_files FROM seller_records GROUP BY key
"""

RECORD_COUNT_PER_FILE = """
WITH r AS (SELECT file_id, pos FROM seller_records UNION ALL SELECT file_id, pos FROM seq_pairs)
SELECT f.path, f.key_class, f.value_class, count(r.file_id) AS n, max(r.pos) AS max_pos
FROM seq_files f LEFT JOIN r ON r.file_id = f.file_id
WHERE f.key_class IS NOT NULL
GROUP BY f.path, f.key_class, f.value_class
"""

EXPORT_CLASS_CENSUS = """
WITH r AS (SELECT file_id, count(*) AS c FROM (SELECT file_id FROM seller_records UNION ALL
                                               SELECT file_id FROM seq_pairs) GROUP BY file_id)
SELECT f.dir, f.key_class, f.value_class, f.compression, count(*) AS n_files,
       CAST(coalesce(sum(r.c), 0) AS BIGINT) AS n_records
FROM seq_files f LEFT JOIN r ON r.file_id = f.file_id
WHERE f.key_class IS NOT NULL
GROUP BY f.dir, f.key_class, f.value_class, f.compression
"""

FIELD_NAME_CENSUS = """
WITH e AS (SELECT DISTINCT rec_id, key, f.name AS name, f.value_class AS value_class
           FROM (SELECT rec_id, key, unnest(fields) AS f FROM seller_records))
SELECT name, value_class, count(*) AS n_records, count(DISTINCT key) AS n_keys
FROM e GROUP BY name, value_class
"""

FIELD_CLASS_DRIFT = """
WITH e AS (SELECT f.name AS name, f.value_class AS value_class
           FROM (SELECT unnest(fields) AS f FROM seller_records)),
c AS (SELECT name, value_class, count(*) AS n FROM e GROUP BY name, value_class),
top AS (SELECT name, arg_max(n, (n, -rank_cls)) AS top_n FROM (
          SELECT *, dense_rank() OVER (ORDER BY value_class) AS rank_cls FROM c) GROUP BY name)
SELECT c.name, list(c.value_class ORDER BY c.value_class) AS classes, sum(c.n) - any_value(t.top_n) AS n_minor
FROM c JOIN top t ON t.name = c.name
GROUP BY c.name HAVING count(*) >= 2
"""

LATEST_RECORD_PER_KEY = """
SELECT r.key, arg_max(r.rec_id, (f.modified, r.pos, r.rec_id)) AS rec_id,
       arg_max(r.file_id, (f.modified, r.pos, r.rec_id)) AS file_id,
       max(f.modified) AS modified,
       CAST(arg_max(len(r.fields), (f.modified, r.pos, r.rec_id)) AS INTEGER) AS n_fields
FROM seller_records r JOIN seq_files f ON f.file_id = r.file_id
GROUP BY r.key
"""

# Bytes print as lower-case hex pairs separated by single spaces.
_HEX = "rtrim(regexp_replace(lower(hex(value_bytes)), '(..)', '\\1 ', 'g'))"

FORMAT_PAIRS = f"""
SELECT pair_id,
       coalesce(CAST(key_long AS VARCHAR), CAST(key_int AS VARCHAR), key_text, '(null)') || chr(9) ||
       coalesce(CAST(value_long AS VARCHAR), value_text, {_HEX}, '(null)') AS line
FROM seq_pairs
"""

_PAIR_KEY = "coalesce(CAST(p.key_long AS VARCHAR), CAST(p.key_int AS VARCHAR), p.key_text, '(null)')"
_PAIR_VALUE = ("coalesce(CAST(p.value_long AS VARCHAR), p.value_text, "
               "rtrim(regexp_replace(lower(hex(p.value_bytes)), '(..)', '\\1 ', 'g')), '(null)')")

SCAN_SEQFILE_PAIRS = f"""
SELECT p.pair_id, {_PAIR_KEY} AS key, {_PAIR_VALUE} AS value, f.key_class, f.value_class
FROM seq_pairs p JOIN seq_files f ON f.file_id = p.file_id
"""

SCAN_SEQFILE_DIRECTORY = f"""
WITH files AS (SELECT * FROM seq_files WHERE NOT is_dir AND NOT ends_with(path, '_SUCCESS')
                                         AND NOT starts_with(name, '.'))
SELECT f.dir, f.path, 'map' AS kind, r.rec_id AS ref, r.key, CAST(NULL AS VARCHAR) AS value
FROM seller_records r JOIN files f ON f.file_id = r.file_id
UNION ALL
SELECT f.dir, f.path, 'pair' AS kind, p.pair_id AS ref, {_PAIR_KEY} AS key, {_PAIR_VALUE} AS value
FROM seq_pairs p JOIN files f ON f.file_id = p.file_id
"""

EXPLODE_CHARS = """
SELECT pair_id, CAST(generate_subscripts(chars, 1) AS BIGINT) AS idx, unnest(chars) AS ch
FROM (SELECT pair_id, string_split(value_text, '') AS chars FROM seq_pairs
      WHERE value_text IS NOT NULL AND value_text <> '')
"""

CHAR_FREQUENCY_OF_PAIR_VALUES = """
WITH c AS (SELECT unnest(string_split(regexp_replace(value_text, '[\\r\\n]', '', 'g'), '')) AS ch
           FROM seq_pairs WHERE value_text IS NOT NULL)
SELECT ch, count(*) AS n, row_number() OVER (ORDER BY encode(ch)) AS pos
FROM c WHERE ch <> '' GROUP BY ch
"""

NESTED_MAP_DEPTH_CENSUS = """
WITH d AS (
  SELECT CASE WHEN len(fields) = 0 THEN 0 ELSE 1 + coalesce(list_max(list_transform(
           list_filter(fields, lambda e: e.value_class = 'MapWritable'),
           lambda e: CASE WHEN len(coalesce(e.entries, [])) = 0 THEN 1
                          ELSE 1 + coalesce(list_max(list_transform(
                                 list_filter(e.entries, lambda x: x.value_class = 'MapWritable'),
                                 lambda x: 1)), 0) END)), 0) END AS depth
  FROM seller_records)
SELECT CAST(depth AS INTEGER) AS depth, count(*) AS n FROM d GROUP BY depth
"""

DISTINCT_CHARS_OF_RECORD_TEXT = """
WITH l1 AS (SELECT unnest(fields) AS e FROM seller_records),
l2 AS (SELECT unnest(e.entries) AS e FROM l1 WHERE e.entries IS NOT NULL),
l3 AS (SELECT unnest(e.entries) AS e FROM l2 WHERE e.entries IS NOT NULL),
s AS (SELECT key AS s FROM seller_records
      UNION ALL SELECT e.name FROM l1 UNION ALL SELECT e.name FROM l2 UNION ALL SELECT e.name FROM l3
      UNION ALL SELECT e.text_value FROM l1 WHERE e.value_class = 'Text'
      UNION ALL SELECT e.text_value FROM l2 WHERE e.value_class = 'Text'
      UNION ALL SELECT e.text_value FROM l3 WHERE e.value_class = 'Text')
SELECT ch, count(*) AS n_strings
FROM (SELECT unnest(list_distinct(string_split(s, ''))) AS ch FROM s WHERE s IS NOT NULL AND s <> '')
GROUP BY ch
"""

# The value classes the record readers understand.
_KNOWN = ("['Text', 'LongWritable', 'IntWritable', 'FloatWritable', 'DoubleWritable', 'BooleanWritable', "
          "'BytesWritable', 'NullWritable', 'MapWritable']")

SEQFILE_RECORD_QUARANTINE = f"""
WITH r AS (
  SELECT rec_id, key,
    flatten(list_transform(fields, lambda e: list_concat([e.value_class],
      flatten(list_transform(coalesce(e.entries, []), lambda x: list_concat([x.value_class],
        list_transform(coalesce(x.entries, []), lambda y: y.value_class))))))) AS classes,
    len(list_distinct(list_transform(fields, lambda e: e.name))) < len(fields)
    OR coalesce(list_bool_or(list_transform(fields, lambda e:
         coalesce(len(list_distinct(list_transform(e.entries, lambda x: x.name))) < len(e.entries), false)
         OR coalesce(list_bool_or(list_transform(coalesce(e.entries, []), lambda x:
              coalesce(len(list_distinct(list_transform(x.entries, lambda y: y.name))) < len(x.entries), false))),
            false))), false) AS collide
  FROM seller_records),
u AS (SELECT *, list_filter(classes, lambda c: NOT list_contains({_KNOWN}, c)) AS unknown FROM r)
SELECT rec_id, key,
       CASE WHEN len(unknown) > 0 THEN 'unknown_class' WHEN collide THEN 'name_collision' END AS reason,
       unknown[1] AS bad_class
FROM u WHERE len(unknown) > 0 OR collide
"""


def _entry_struct(var: str, nested: str | None) -> str:
    """A comparable struct of one entry; floats as text so that -0.0 and 0.0 differ."""
    base = (f"name: {var}.name, nc: {var}.name_class, vc: {var}.value_class, l: {var}.long_value, "
            f"i: {var}.int_value, f: CAST({var}.float_value AS VARCHAR), d: CAST({var}.double_value AS VARCHAR), "
            f"b: {var}.bool_value, t: {var}.text_value, y: {var}.bytes_value")
    return "{" + base + (f", m: {nested}" if nested else "") + "}"


_LEVEL3 = f"list_sort(list_transform(x.entries, lambda y: {_entry_struct('y', None)}))"
_LEVEL2 = (f"list_sort(list_transform(e.entries, lambda x: "
           f"{_entry_struct('x', f'CASE WHEN x.entries IS NULL THEN NULL ELSE {_LEVEL3} END')}))")
_LEVEL1 = (f"list_sort(list_transform(fields, lambda e: "
           f"{_entry_struct('e', f'CASE WHEN e.entries IS NULL THEN NULL ELSE {_LEVEL2} END')}))")

DUPLICATE_RECORDS = f"""
WITH c AS (SELECT rec_id, key, {_LEVEL1} AS canon FROM seller_records)
SELECT min(rec_id) AS first_rec_id, key, count(*) AS n, list(rec_id ORDER BY rec_id) AS rec_ids
FROM c GROUP BY key, canon HAVING count(*) >= 2
"""
