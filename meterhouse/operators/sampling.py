"""Exact stratified sampling that does not sort whole strata."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.operators.joins import materialize_join_side

_SAMPLE_HASH_BITS = 52


def stratified_sample(
    df: DataFrame, stratum_col: str, id_col: str, one_in_n: int, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in_n`` rows per stratum, rounding up, and add ``stratum_size`` and ``sample_weight``.

    Selects the rows with the lowest hashes of their unique id, so the sample is deterministic. Hashes are counted
    in buckets that halve in width toward the expected cutoff. Buckets below the actual cutoff are selected in full.
    Only the bucket containing the cutoff is ranked, and its size is about the square root of the stratum's quota.
    """
    row_hash = F.shiftrightunsigned(
        F.xxhash64(id_col, F.lit(seed)), 64 - _SAMPLE_HASH_BITS
    )
    offset = F.col("draw") - F.lit(2**_SAMPLE_HASH_BITS // one_in_n)
    bucket = (F.signum(offset) * F.ceil(F.log2(F.abs(offset) + 1))).cast("int")
    bucketed = df.withColumn("draw", row_hash).withColumn("band", bucket)

    stratum_window = Window.partitionBy("band_stratum")
    bucket_quotas = (
        bucketed.groupBy(
            F.col(stratum_col).alias("band_stratum"), F.col("band").alias("band_number")
        )
        .agg(F.count("*").alias("band_size"))
        .withColumn("stratum_size", F.sum("band_size").over(stratum_window))
        .withColumn("quota", F.expr(f"(stratum_size + {one_in_n - 1}) div {one_in_n}"))
        .withColumn(
            "rows_below",
            F.sum("band_size").over(stratum_window.orderBy("band_number"))
            - F.col("band_size"),
        )
        .withColumn("places_left", F.col("quota") - F.col("rows_below"))
        .filter(F.col("places_left") > 0)
    )
    join_condition = F.col(stratum_col).eqNullSafe(F.col("band_stratum")) & (
        F.col("band") == F.col("band_number")
    )

    # Fully selected buckets need no ranking, so each of their rows gets its own window partition.
    singleton_key = F.when(F.col("band_size") <= F.col("places_left"), F.col(id_col))
    row_number = F.row_number().over(
        Window.partitionBy(stratum_col, "band", singleton_key).orderBy("draw", id_col)
    )
    return (
        bucketed.join(materialize_join_side(bucket_quotas), join_condition)
        .withColumn("place", row_number)
        .filter(F.col("place") <= F.col("places_left"))
        .select(
            *df.columns,
            "stratum_size",
            (F.col("stratum_size") / F.col("quota")).alias("sample_weight"),
        )
    )
