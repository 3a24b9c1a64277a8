"""IP protocol numbers and TCP flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, split

TCP, UDP = 6, 17
FIN, SYN, RST, ACK = 1, 2, 4, 16

# TCP flag letters, ordered from least to most significant bit.
FLAG_LETTERS = "FSRPAUEC"


def format_tcp_flags(flags: Column) -> Column:
    """Format a TCP flags byte as letters, e.g. ``SA`` for 18."""
    flag_strings = (
        "".join(letter for bit, letter in enumerate(FLAG_LETTERS) if byte >> bit & 1)
        for byte in range(256)
    )
    return get(split(lit(",".join(flag_strings)), ","), flags)
