"""Helpers for Hive-style partition directory names."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql.functions import octet_length, regexp_replace

# Characters that Spark escapes as %XX in partition directory names, and its placeholder for null.
_CHARS_TO_ESCAPE = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum length of a path component on local file systems and HDFS.
MAX_NAME_BYTES = 255


def folder_name(column: str, value: str | None) -> str:
    """Return the partition directory name that Spark uses for ``value``."""
    escaped = _CHARS_TO_ESCAPE.sub(
        lambda match: f"%{ord(match[0]):02X}", value or _HIVE_DEFAULT_PARTITION
    )
    return f"{column}={escaped}"


def folder_values(folder: str) -> tuple[str, ...]:
    """Parse the partition values from a relative partition path."""
    return tuple(unquote(name.partition("=")[2]) for name in folder.split("/"))


def is_too_long(symbol: Column) -> Column:
    """Check if ``symbol`` is too long for a directory name. Escaped characters take three bytes."""
    max_value_bytes = MAX_NAME_BYTES - len("symbol=")
    escaped = regexp_replace(symbol, _CHARS_TO_ESCAPE.pattern, "%XX")
    return (octet_length(symbol) > max_value_bytes // 3) & (
        octet_length(escaped) > max_value_bytes
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)
