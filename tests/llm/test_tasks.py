import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from custlake.llm.tasks import GROUPS_PER_TASK, group_round_robin
from tests.helpers import bag


@pytest.mark.parametrize(
    ("groups", "tasks"), [(3, 3), (80, 8), (10 * GROUPS_PER_TASK, 10)]
)
def test_groups_per_task_are_balanced_and_bounded(spark, groups, tasks):
    df = spark.range(groups).select(col("id").cast("int"))
    sizes_df = group_round_robin(df, "id", groups).applyInArrow(
        lambda group: pa.table({"n": [len(group)]}), "n long"
    )
    assert bag(sizes_df, spark_partition_id()) == {
        (task,): groups // tasks for task in range(tasks)
    }
