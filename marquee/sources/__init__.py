"""Reading and writing data: parquet tables, CSV exports and plain text lines."""

from marquee.sources.csv import read_csv, write_csv
from marquee.sources.lines import from_lines, read_lines, write_lines
from marquee.sources.tables import FILM_COMMENTS_SCHEMA, FILMS_SCHEMA, read_table
from marquee.sources.workspace import fresh_dir, work_root

__all__ = [
    "FILMS_SCHEMA",
    "FILM_COMMENTS_SCHEMA",
    "fresh_dir",
    "from_lines",
    "read_csv",
    "read_lines",
    "read_table",
    "work_root",
    "write_csv",
    "write_lines",
]
