"""Broadcast join hints based on the measured size of a lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length, to_json

BROADCAST_LIMIT_BYTES = 64 << 20

# Size of a value in a broadcast hash table, excluding the payload of string and binary values.
_BYTES_PER_VALUE = 16
# Nested values are measured as JSON, where an eight-byte number takes at least two bytes.
_BYTES_PER_JSON_BYTE = 4


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a lookup table if its measured size is within ``limit_bytes``.

    If the table is larger, or the session has broadcasts disabled, hint a sort-merge join, whose
    skewed partitions adaptive query execution can split. Measuring scans ``df`` once, so
    materialize it first if it is expensive to compute.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return df.hint("merge")
    row_bytes = lit(_BYTES_PER_VALUE * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
        elif dtype.startswith(("array", "map", "struct")):
            json_bytes = coalesce(octet_length(to_json(name)), lit(0))
            row_bytes += json_bytes.cast("long") * _BYTES_PER_JSON_BYTE
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= limit_bytes else df.hint("merge")
