import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Build a small table: table("id long, text string", rows)."""
    return lambda schema, rows, parts=3: spark.createDataFrame(rows, schema).repartition(parts)
