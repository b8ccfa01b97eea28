"""Writers: unquoted delimited text, centroid and assignment lines, reports and console output."""

from orbweave.sinks.text import (
    print_rows,
    read_latest_report,
    write_delimited,
    write_id_lines,
    write_lines,
    write_points,
    write_report_lines,
    write_table,
)

__all__ = [
    "print_rows",
    "read_latest_report",
    "write_delimited",
    "write_id_lines",
    "write_lines",
    "write_points",
    "write_report_lines",
    "write_table",
]
