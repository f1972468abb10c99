"""Operator-facing job output: previews, schemas and row count reconciliation.

Reports go to standard output, like those of `DataFrame.show`. Progress goes to the logger.
"""

import logging
from collections.abc import Iterable, Sequence
from itertools import islice

from pyspark.sql import DataFrame

log = logging.getLogger("tillstream")

_PAGE_SIZE = 1000


class ControlError(RuntimeError):
    """Rows were lost or duplicated between two stages of a job."""


def print_table(title: str, columns: Sequence[str], rows: Iterable[Sequence]) -> None:
    """Print rows as an aligned table without truncating values."""
    cells = [
        columns,
        *(["NULL" if value is None else str(value) for value in row] for row in rows),
    ]
    widths = [max(map(len, column)) for column in zip(*cells)][:-1] + [0]
    print(
        "\n".join([title, *(" | ".join(map(str.ljust, row, widths)) for row in cells)])
    )


def preview(title: str, df: DataFrame, limit: int = 20) -> None:
    """Print the first `limit` rows."""
    print_table(title, df.columns, df.take(limit))


def show_all(title: str, df: DataFrame) -> None:
    """Print all rows in pages, fetching one partition at a time."""
    row_iterator = df.toLocalIterator()
    while page := list(islice(row_iterator, _PAGE_SIZE)):
        print_table(title, df.columns, page)


def print_schema(title: str, df: DataFrame) -> None:
    """Print the column names and types."""
    print(f"{title}\n{df.schema.treeString()}")


def require_equal_counts(**counts: int) -> None:
    """Raise `ControlError` unless all stages have the same row count."""
    summary = ", ".join(f"{stage}={count}" for stage, count in counts.items())
    if len(set(counts.values())) > 1:
        raise ControlError(f"row counts disagree: {summary}")
    log.info("Row counts agree: %s", summary)
