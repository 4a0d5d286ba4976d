import pytest


@pytest.fixture
def small_batches(spark, many_partitions):
    """Use small Arrow batches and multiple partitions so that runs and groups span batch and partition boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
