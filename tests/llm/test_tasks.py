import pyarrow as pa

from depotflow.llm.tasks import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
)
from tests.support import with_settings


def test_limits_arrow_batch_size_without_truncating_texts(spark):
    def compute_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [list(map(len, batch["text"].to_pylist()))]}
            )

    lengths = [BATCH_BYTES // 10] * 40 + [3 * BATCH_BYTES]
    lengths_df = spark.createDataFrame([(n,) for n in lengths], "n int").coalesce(1)
    limit_arrow_batch_size(spark)
    batches_df = lengths_df.selectExpr("repeat('a', n) as text").mapInArrow(
        compute_text_lengths, "lengths array<long>"
    )
    batches = [row.lengths for row in batches_df.collect()]
    assert [n for batch in batches for n in batch] == lengths
    assert all(sum(batch[:-1]) <= BATCH_BYTES for batch in batches)


def test_preserves_configured_session_batch_limit(spark):
    with with_settings(spark, {BATCH_BYTES_CONFIG_KEY: "1000"}):
        configured_limit = spark.conf.get(BATCH_BYTES_CONFIG_KEY)
        limit_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == configured_limit
