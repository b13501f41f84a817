"""SQL expression builders shared by the DuckDB reference queries of all domains."""


def date_key(date_expr: str) -> str:
    return f"CAST(strftime({date_expr}, '%Y%m%d') AS INTEGER)"


def parse_iso_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    utc_timestamp = f"make_timestamp(epoch_us(TRY_CAST({expr} AS TIMESTAMPTZ)))"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {utc_timestamp} END"


def proper_case(expr: str) -> str:
    tokens = rf"regexp_extract_all(trim({expr}, ' '), '[\pL\pN]+|[^\pL\pN]+')"
    capitalized = (
        f"list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:]))"
    )
    return f"CASE WHEN {expr} IS NOT NULL THEN coalesce(array_to_string({capitalized}, ''), '') END"


def rounded_ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Divide and round half away from zero using integer arithmetic, since DuckDB divides decimals as doubles."""
    dividend, divisor = (
        f"CAST(CAST({operand} AS DECIMAL(30,7)) * 10000000 AS HUGEINT)"
        for operand in (numerator, denominator)
    )
    magnitude = f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    unscaled_value = (
        f"CAST(sign({dividend}) * sign({divisor}) * ({magnitude}) AS DECIMAL(30,0))"
    )
    return f"CAST({unscaled_value} * {10**-scale:.{scale}f} AS DECIMAL({precision},{scale}))"


def parse_json_object(expr: str) -> str:
    """Parse a string as JSON, yielding null unless it is a single valid JSON object."""
    return f"CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = 'OBJECT' THEN TRY_CAST({expr} AS JSON) END"


def json_text(expr: str) -> str:
    return f"CASE WHEN json_type({expr}) = 'VARCHAR' THEN ({expr})->>'$' END"


def json_number(expr: str) -> str:
    return f"CASE WHEN json_type({expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN ({expr})->>'$' END"
