"""Parse the year or quarter from possibly malformed date strings; no finer granularity is used."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_of(date: str) -> Column:
    """Parse the first four characters as the year, or return null if not all are ASCII digits."""
    return F.expr(
        f"CASE WHEN {date} RLIKE '^[0-9]{{4}}' THEN int(substr({date}, 1, 4)) END"
    )


def quarter_of(date: str) -> Column:
    """Return the quarter index, 4 * year + quarter (0 to 3), of a date string.

    Accepts yyyy-MM-dd or MM/dd/yyyy, ignoring leading spaces. Other formats return null.
    """
    trimmed = F.ltrim(date)
    month_pattern = "(0[1-9]|1[0-2])"

    def parse_quarter(year_pos: int, month_pos: int) -> Column:
        month_index = trimmed.substr(month_pos, 2).cast("int") - 1
        return 4 * trimmed.substr(year_pos, 4).cast("int") + (month_index / 3).cast(
            "int"
        )

    is_iso_format = trimmed.rlike(f"^[0-9]{{4}}-{month_pattern}-[0-9]{{2}}")
    is_us_format = trimmed.rlike(f"^{month_pattern}/[0-9]{{2}}/[0-9]{{4}}")
    return F.when(is_iso_format, parse_quarter(1, 6)).when(
        is_us_format, parse_quarter(7, 1)
    )
