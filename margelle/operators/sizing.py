"""Size checks that decide when a side table may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key tables up to this many bytes are broadcast to every task; larger ones are
# joined with a shuffle so that no executor has to hold them whole.
BROADCAST_MAX_BYTES = 64 << 20
# What a broadcast row takes beside its text.
ROW_BYTES = 48


def text_bytes(keys: DataFrame) -> int:
    """About how much memory a table of text columns takes as a broadcast."""
    row = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in keys.columns), F.lit(ROW_BYTES))
    return keys.agg(F.sum(row.cast("long"))).first()[0] or 0
