"""DuckDB statements that state what some queries return, used to test them.

Each statement lives in ``sql/<query>.sql`` beside this module and reads the input
tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """Every statement by query name."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}


DECODED_FOLDER = Path(__file__).with_name("sql_decoded")


def statements_over_decoded() -> dict[str, str]:
    """Statements that also read the decoded messages, as views ``decoded_profiles``
    (valid profile messages: topic, partition, offset and the table columns) and
    ``decoded_accounts`` (valid account events: topic, partition, offset and fields).

    They check the ingestion jobs' planning, slicing, dedup and merge given decoded
    input, which SQL alone cannot produce from Avro bodies.
    """
    return {p.stem: p.read_text() for p in sorted(DECODED_FOLDER.glob("*.sql"))}
