"""Content-based fingerprints for DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64


def fingerprint(df: DataFrame) -> str:
    """Return a 16-digit hex checksum of the rows, independent of row order and partitioning."""
    row_hash = xxhash64(*df.columns).cast("decimal(20, 0)")
    checksum = df.agg(F.sum(row_hash)).first()[0]
    return f"{int(checksum or 0) % 2**64:016x}"
