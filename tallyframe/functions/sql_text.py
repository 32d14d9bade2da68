"""DuckDB SQL fragments that state the field rules of the analyses, used to
build each analysis' reference SQL (a plain-SQL restatement of what the
analysis returns, run by the tests against the same tables)."""


def sql_number(field: str) -> str:
    """Finite plain decimal or exponent number, blanks trimmed; else null."""
    t = f"trim({field})"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(try_cast({t} AS DOUBLE)) THEN try_cast({t} AS DOUBLE) END)")


def sql_route(field: str = "route_short_name") -> str:
    """Optional minus sign and digits in 32-bit range, blanks trimmed."""
    t = f"trim({field})"
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN try_cast({t} AS INTEGER) END)"


def sql_hms(field: str, max_hour: int):
    """(hour, minute, second) of h:m:s text with 1-2 digit parts."""
    t = f"trim({field})"
    pat = "'^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$'"
    parts = [f"try_cast(regexp_extract({t}, {pat}, {i}) AS INTEGER)" for i in (1, 2, 3)]
    ok = (f"(regexp_full_match({t}, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') AND {parts[0]} <= {max_hour} "
          f"AND {parts[1]} <= 59 AND {parts[2]} <= 59)")
    return tuple(f"(CASE WHEN {ok} THEN {p} END)" for p in parts)


def sql_mdy(field: str) -> str:
    """M/d/yyyy or M/d/yy date (yy means 20yy), naming a real day."""
    t = f"trim({field})"
    pat = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$'"
    y = f"regexp_extract({t}, {pat}, 3)"
    year = f"(CASE WHEN length({y}) = 2 THEN 2000 + CAST({y} AS INTEGER) ELSE CAST({y} AS INTEGER) END)"
    text = (f"lpad(CAST({year} AS VARCHAR), 4, '0') || '-' || regexp_extract({t}, {pat}, 1) || '-' "
            f"|| regexp_extract({t}, {pat}, 2)")
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{4}}|[0-9]{{2}})') "
            f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END)")


def sql_review_records(extra: str = "") -> str:
    """Review lines that are JSON objects with typed fields, as a CTE body."""
    def s(path):
        return f"(CASE WHEN json_type(value, '{path}') = 'VARCHAR' THEN value->>'{path}' END)"

    def i(path):
        return f"(CASE WHEN json_type(value, '{path}') IN ('BIGINT', 'UBIGINT') THEN try_cast(value->>'{path}' AS BIGINT) END)"
    rating_kind = "json_type(value, '$.overall')"
    rating = (f"(CASE WHEN {rating_kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(value->>'$.overall' AS DOUBLE) "
              f"WHEN {rating_kind} = 'VARCHAR' THEN {sql_number(chr(40) + 'value->>' + chr(39) + '$.overall' + chr(39) + chr(41))} END)")
    hy, ht = i("$.helpful[0]"), i("$.helpful[1]")
    return (f"SELECT line_id, {s('$.reviewerID')} AS reviewer_id, {s('$.reviewerName')} AS reviewer_name, "
            f"{hy} AS helpful_yes, {ht} AS helpful_total, "
            f"{s('$.reviewText')} AS review_text, {rating} AS rating, {s('$.reviewTime')} AS review_time, "
            f"{i('$.unixReviewTime')} AS review_unix_ts{extra} "
            f"FROM review_lines WHERE json_valid(value) AND json_type(value) = 'OBJECT'")
