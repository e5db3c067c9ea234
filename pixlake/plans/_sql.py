"""SQL fragments shared by the result statements (DuckDB dialect).

Each job module keeps, beside its Spark code, a plain SQL statement of what
the job returns over the same tables registered as views. Tests run both and
compare. These fragments spell the shared rules once.
"""

# Parse a text column holding ISO-8601 time ('+00:00', 'Z' or no zone = UTC) to a naive UTC timestamp.
def parsed_ts(col: str) -> str:
    return (
        f"(CASE WHEN regexp_matches(trim({col}), '(Z|[+-][0-9][0-9]:[0-9][0-9])$') "
        f"THEN try_cast(trim({col}) AS TIMESTAMPTZ) "
        f"ELSE try_cast(trim({col}) || '+00:00' AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC'"
    )


# The storage-safe run id of a scheduler run id.
def sanitized(col: str) -> str:
    return f"substr(replace(replace({col}, ':', '_'), '+', '_'), 1, 64)"


# Structural tags of a processed size, as a list in tag order.
def structural(w: str, h: str) -> str:
    ok = f"({w} IS NOT NULL AND {h} IS NOT NULL AND {w} > 0 AND {h} > 0)"
    ratio = f"(CAST({w} AS DOUBLE) / CAST({h} AS DOUBLE))"
    longer = f"greatest(CAST({w} AS DOUBLE), CAST({h} AS DOUBLE))"
    shape = f"CASE WHEN {ratio} > 1.5 THEN 'wide' WHEN {ratio} < 0.67 THEN 'portrait_orientation' ELSE 'square_like' END"
    res = f"CASE WHEN {longer} >= 1024 THEN 'high_res' WHEN {longer} <= 256 THEN 'low_res' END"
    return (
        f"(CASE WHEN {ok} THEN list_filter([{shape}, {res}], lambda x: x IS NOT NULL) ELSE CAST([] AS VARCHAR[]) END)"
    )


# A JSON array of strings, NULL when the text is not one.
def tags_list(col: str) -> str:
    return (
        f"(CASE WHEN coalesce(json_valid({col}), false) THEN "
        f"CASE WHEN json_type({col}) = 'ARRAY' THEN CAST(json({col}) AS VARCHAR[]) END END)"
    )


def is_json_array(col: str) -> str:
    return f"(CASE WHEN coalesce(json_valid({col}), false) THEN json_type({col}) = 'ARRAY' ELSE false END)"


def is_json_object(col: str) -> str:
    return f"(CASE WHEN coalesce(json_valid({col}), false) THEN json_type({col}) = 'OBJECT' ELSE false END)"
