"""Locale-independent number formatting for reports."""

from clickwise.functions.sql import literal

# No double has a significant digit beyond this many decimal places.
_MAX_DECIMALS = 325


def format_fixed_decimals(expression: str, decimals: int) -> str:
    """Build SQL that formats ``expression`` to ``decimals`` places, rounding its binary value half to even."""
    # The JVM incorrectly treats the double nearest to half a unit in the last decimal place as an exact tie.
    half_unit = float(f"5e-{decimals + 1}")
    near_tie_cases = " ".join(
        f"WHEN {literal(tie)} THEN '{tie:.{decimals}f}'"
        for tie in (half_unit, -half_unit)
    )
    return f"CASE {expression} {near_tie_cases} ELSE format_number({expression}, '0.{'0' * decimals}') END"


def format_plain_decimal(expression: str) -> str:
    """Build SQL that formats ``expression`` in its shortest form without scientific notation, e.g. 0.0001."""
    return f"format_number({expression}, concat('0.', repeat('#', {_MAX_DECIMALS})))"
