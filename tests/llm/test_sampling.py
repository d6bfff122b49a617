import pytest
from pyspark.sql.functions import xxhash64

from shelfscore.llm.sampling import draw


@pytest.mark.parametrize(
    ("count", "limit"), [(0, 5), (3, 5), (50_000, 1), (50_000, 200)]
)
def test_sample_matches_top_k_by_hash_regardless_of_partitioning(spark, count, limit):
    expected = spark.range(count).orderBy(xxhash64("id")).limit(limit).collect()
    for num_partitions in (1, 7):
        assert (
            draw(spark.range(0, count, 1, num_partitions), "id", limit).collect()
            == expected
        )


def test_skewed_key_does_not_reduce_sample_size(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id) AS key", "id")
    assert draw(df, "key", 100).count() == 100
