"""SQL expression builders for numbers and timestamps. Arguments and return values are SQL strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
NOW_UTC = "convert_timezone('UTC', localtimestamp())"

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def exprs(*sql_exprs: str) -> list[Column]:
    """Convert SQL strings to Columns, for methods such as ``agg`` that do not accept SQL strings."""
    return [F.expr(sql_expr) for sql_expr in sql_exprs]


def first_match(cases: dict[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the first label in ``cases`` whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in cases.items()
    )
    return (
        f"CASE {branches} END"
        if otherwise is None
        else f"CASE {branches} ELSE '{otherwise}' END"
    )


def is_finite(value: str) -> str:
    """Build a predicate that is false for null, NaN and infinities. Spark orders NaN above infinity."""
    return f"({value} IS NOT NULL AND abs({value}) < double('Infinity'))"


def finite_or_null(value: str) -> str:
    return f"if({is_finite(value)}, {value}, NULL)"


def exact_mean(value: str) -> str:
    """Build a mean aggregate that is exact for constant input, where rounding error could cause spurious variance."""
    return f"if(min({value}) = max({value}), min({value}), avg({value}))"


def parse_integer(text: str) -> str:
    """Parse ``text`` as a bigint, ignoring surrounding spaces. Invalid input yields null."""
    return f"if(trim({text}) RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS bigint), NULL)"


def parse_decimal(text: str) -> str:
    """Parse ``text`` in decimal or scientific notation as a double. Invalid input yields null."""
    return f"if(trim({text}) RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS double), NULL)"


def parse_truncated(text: str) -> str:
    """Parse ``text`` as a decimal and truncate it toward zero. Yields null unless the result fits in a bigint.

    The double is only used to rule out extreme exponents. Digits are truncated as a string to avoid rounding.
    """
    integer_part, fraction, exponent = (
        f"regexp_extract({text}, r'{pattern}')"
        for pattern in (r"^[ +-]*([0-9]*)", r"\.([0-9]*)", r"[eE]([+-]?[0-9]+)")
    )
    length = f"length({integer_part}) + coalesce(try_cast({exponent} AS int), 0)"
    digits = f"if(startswith(trim({text}), '-'), '-0', '0') || rpad({integer_part} || {fraction}, {length}, '0')"
    return f"""coalesce({parse_integer(text)}, CASE
        WHEN abs({parse_decimal(text)}) < 0.5 THEN 0L
        WHEN abs({parse_decimal(text)}) < 1e19 THEN try_cast({digits} AS bigint)
    END)"""


def bucket_start(ts: str, width: str | int, origin: str = "0") -> str:
    """Return the start of the bucket containing ``ts``, for buckets of size ``width`` aligned to ``origin``.

    The result is clamped to the minimum bigint, so a corrupt timestamp cannot fail the job.
    """
    offset = f"pmod(pmod({ts}, {width}) - pmod({origin}, {width}), {width})"
    return f"coalesce(try_subtract({ts}, {offset}), {-(2**63)}L)"


def chunk_index(ts: str, start: str, period: str, points_per_chunk: str | int) -> str:
    """Return the zero-based chunk index for ``ts >= start``, or null if the period is not positive.

    Declared dates and periods may be any bigint, so two divisions and a decimal fallback are used to avoid overflow.
    """
    elapsed_periods = f"""coalesce(
        try_subtract({ts}, {start}) div {period}, (CAST({ts} AS decimal(20)) - {start}) div {period}
    )"""
    return f"if({period} > 0, {elapsed_periods} div {points_per_chunk}, NULL)"
