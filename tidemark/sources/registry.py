"""Writer schemas by id, loaded from a schema registry table.

The registry is small by nature (one row per registered schema version), so it is
collected to the driver once and shipped to the decode tasks with the task closure.
Its size is checked before collecting.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

MAX_SCHEMAS = 100_000
