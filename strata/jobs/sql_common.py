"""SQL fragments shared by the DuckDB statements that state what the jobs return.

These run in DuckDB over views named after the landed tables. DuckDB's regular expressions
have no look-ahead, so the line split marks separators outside quotes first: split on the
quote character, replace ';' in the segments outside quotes by U+0001, rejoin and split there.
"""

# Raw records: one per non-empty line, fields untrimmed, empty as NULL, quotes removed.
RAW_RECORDS_CTE = r"""
split_lines AS (
  SELECT l.line_id, l.file_id, l.line_no, l.line,
         string_split(array_to_string(list_transform(string_split(l.line, '"'),
             lambda s, i: CASE WHEN i % 2 = 1 THEN replace(s, ';', chr(1)) ELSE s END), '"'), chr(1)) AS f
  FROM municipio_lines l WHERE l.line <> ''
),
raw_records AS (
  SELECT line_id, file_id, line_no, line,
         CASE WHEN f[1] <> '' THEN regexp_replace(f[1], '^"(.*)"$', '\1') END AS municipio_id,
         CASE WHEN f[2] <> '' THEN regexp_replace(f[2], '^"(.*)"$', '\1') END AS municipio_name,
         CASE WHEN f[3] <> '' THEN regexp_replace(f[3], '^"(.*)"$', '\1') END AS state,
         CAST(len(f) AS INTEGER) AS n_fields,
         f
  FROM split_lines
),
bronze_rows AS (
  SELECT line_id, file_id, line_no, line, n_fields,
         trim(municipio_id, ' ') AS municipio_id,
         trim(municipio_name, ' ') AS municipio_name,
         trim(state, ' ') AS state,
         DATE '2024-01-15' AS ingestion_date
  FROM raw_records
),
silver_rows AS (
  SELECT line_id, file_id, line_no,
         TRY_CAST(NULLIF(regexp_extract(municipio_id, '^([+-]?[0-9]+)(\.[0-9]+)?$', 1), '') AS INTEGER) AS municipio_id,
         upper(municipio_name) AS municipio_name,
         upper(state) AS state,
         ingestion_date,
         CASE
           WHEN upper(state) IN ('ES','MG','RJ','SP') THEN 'SUDESTE'
           WHEN upper(state) IN ('PR','RS','SC') THEN 'SUL'
           WHEN upper(state) IN ('DF','GO','MS','MT') THEN 'CENTRO_OESTE'
           WHEN upper(state) IN ('AL','BA','CE','MA','PB','PE','PI','RN','SE') THEN 'NORDESTE'
           WHEN upper(state) IN ('AC','AM','AP','PA','RO','RR','TO') THEN 'NORTE'
           ELSE 'UNKNOWN'
         END AS region
  FROM bronze_rows WHERE municipio_id IS NOT NULL
)
"""

STATE_CODES_SQL = (
    "('AC','AL','AM','AP','BA','CE','DF','ES','GO','MA','MG','MS','MT','PA','PB',"
    "'PE','PI','PR','RJ','RN','RO','RR','RS','SC','SE','SP','TO')"
)


def with_records(body: str) -> str:
    """A full statement: the record CTEs, then ``body`` (which may add CTEs after a comma)."""
    body = body.strip()
    if body.startswith(","):
        return "WITH " + RAW_RECORDS_CTE.strip() + body + "\n"
    return "WITH " + RAW_RECORDS_CTE.strip() + "\n" + body + "\n"
