import pytest

from tests.support import settings

# Spread literal rows across multiple partitions and send them to Python in multiple Arrow batches.
MULTI_BATCH_CONF = {
    "spark.sql.leafNodeDefaultParallelism": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


@pytest.fixture(scope="module")
def spark(spark):
    with settings(spark, MULTI_BATCH_CONF):
        yield spark
