from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from tallywatch.llm.tasks import BATCH_BYTES_SETTING, SLICE_BYTES, map_partitions


def get_max_batch_size(spark):
    def measure_batch_sizes(batches):
        yield [[batch.nbytes for batch in batches]]

    texts_df = spark.range(0, 500, 1, 1).select(
        repeat(lit("x"), 20_000).cast("binary").alias("data")
    )
    return (
        map_partitions(texts_df, measure_batch_sizes, "size long")
        .agg(F.max("size"))
        .first()[0]
    )


def test_map_partitions_limits_batch_size_for_long_texts(spark):
    assert get_max_batch_size(spark) <= SLICE_BYTES


def test_map_partitions_respects_session_batch_size(spark):
    spark.conf.set(BATCH_BYTES_SETTING, "16m")
    try:
        assert get_max_batch_size(spark) > SLICE_BYTES
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)
