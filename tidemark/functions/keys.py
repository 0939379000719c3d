"""Path-safe partition keys.

A partition folder is named ``<column>=<escaped value>``, and file systems limit
one name to 255 bytes, so a long string key cannot be a folder name. A table keyed
by free text partitions by ``path_safe_key(value)`` and keeps the exact value in a
data column. The key is the SHA-256 of the text whatever its length, so different
texts never share a folder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_safe_key(value: Column) -> Column:
    """64 hexadecimal digits that stand for the text; null for null and ''."""
    return F.when(value != "", F.sha2(value.cast("binary"), 256))
