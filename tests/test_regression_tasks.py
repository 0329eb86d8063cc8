"""Test that logistic regression training bounds the number of samples per partition."""

from pyspark.sql import functions as F

from tests.support import build
from touchline.models import sequence


def test_partition_size_is_bounded_for_highly_compressible_samples(spark, monkeypatch):
    def get_partition_sizes(_, df):
        return [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]

    monkeypatch.setattr(sequence.LogisticRegression, "fit", get_partition_sizes)
    monkeypatch.setattr(sequence, "GROUP_ROWS", 20)
    num_matches = 100 * spark.sparkContext.defaultParallelism
    matches = [
        build.match(n, build.day(n), "A", "B", n % 3, 1) for n in range(num_matches)
    ]
    samples = sequence.OUTCOME.samples(build.table(spark, "match_history", matches))
    partition_sizes = sequence.fit(sequence.OUTCOME, samples)
    assert (
        sum(partition_sizes) == samples.rows.filter("split = 'train'").count()
        and max(partition_sizes) <= 20
    )
