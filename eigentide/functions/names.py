"""Naming rules for output series, variance tables and metadata keys."""

# Defaults and formats for reduction arguments.
PLACEHOLDER = "{pc_id}"
DEFAULT_PATTERN = "PC{pc_id}"
PATTERN_SUFFIX = "_PC{pc_id}"
DEFAULT_CHUNK_POINTS = 50_000
TABLE_NAME_PATTERN = "[a-zA-Z0-9_-]+"

# Metadata keys that the library reads or writes.
START_DATE = "start_date"
END_DATE = "end_date"
PERIOD = "qual_ref_period"
NB_POINTS = "qual_nb_points"
METRIC = "metric"


def output_name(pattern: str, pc_id: str) -> str:
    """Build SQL for the name of component ``pc_id``, appending the placeholder if the pattern lacks one."""
    resolved_pattern = f"""CASE
        WHEN {pattern} IS NULL THEN '{DEFAULT_PATTERN}'
        WHEN contains({pattern}, '{PLACEHOLDER}') THEN {pattern}
        ELSE {pattern} || '{PATTERN_SUFFIX}'
    END"""
    return f"replace({resolved_pattern}, '{PLACEHOLDER}', string({pc_id}))"


def is_valid_table_name(text: str) -> str:
    """Build a SQL predicate that checks whether ``text`` fully matches the table name pattern."""
    return rf"({text} RLIKE r'^{TABLE_NAME_PATTERN}\z')"


def new_tsuid(version: int, *key_exprs: str) -> str:
    """Build SQL for the id of a series created in the given store version: 32 uppercase hex digits.

    The id is a hash rather than a random value, so it is deterministic across task retries.
    """
    return f"hex(unhex(left(sha2(concat_ws('/', '{version}', {', '.join(key_exprs)}), 256), 32)))"
