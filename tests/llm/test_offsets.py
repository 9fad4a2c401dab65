"""Test running totals computed over range partitions."""

from itertools import accumulate

from pyspark.sql.functions import col, desc, spark_partition_id

from roomloom.llm.offsets import with_offsets
from roomloom.sources.workspace import ScratchSpace


def test_skewed_group_is_summed_across_multiple_tasks(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 12}
    )
    input_df = spark.range(3000).selectExpr(
        "id", "if(id % 10 = 0, 'small', NULL) AS key"
    )
    with ScratchSpace(spark) as scratch:
        offsets_df = with_offsets(
            input_df, scratch, [desc("id")], {"before": col("id")}, ["key"]
        )
        rows = offsets_df.withColumn("task", spark_partition_id()).collect()
    for key in ("small", None):
        group_rows = sorted(
            (row for row in rows if row.key == key), key=lambda row: -row.id
        )
        assert [row.before for row in group_rows] == [
            0,
            *accumulate(row.id for row in group_rows[:-1]),
        ]
    assert len({row.task for row in rows if row.key is None}) > 3
