"""Select the top N rows per key, even when keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from fieldhouse.runtime import get_shuffle_partitions

_FAN_IN = 64


def top_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column], id_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per key by ``order_by``, with a ``rank`` column.

    ``id_col`` breaks ties and must be unique within a key. Rows are ranked in salted buckets, and
    each bucket's top rows are re-ranked in progressively fewer buckets. This spreads a hot key
    across tasks and bounds the bucket size after the first round.
    """
    bucket_counts = [_FAN_IN, 1]
    while bucket_counts[0] * _FAN_IN <= get_shuffle_partitions(df.sparkSession):
        bucket_counts.insert(0, bucket_counts[0] * _FAN_IN)
    for n_buckets in bucket_counts:
        salt_cols = [pmod(xxhash64(id_col), lit(n_buckets))] if n_buckets > 1 else []
        rank = row_number().over(
            Window.partitionBy(key, *salt_cols).orderBy(*order_by, id_col)
        )
        df = df.withColumn("rank", rank).filter(col("rank") <= n)
    return df
