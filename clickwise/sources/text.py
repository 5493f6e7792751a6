"""Line numbering for text files and repartitioning for non-splittable gzip files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clickwise.execution import get_conf_bytes

LINES_PER_BLOCK = 8192

# Increases within a file but may have gaps, which lets tasks read one uncompressed file in parallel. The lower
# 33 bits of the ID hold the row number within the partition.
LINE_NO = f"_metadata.file_block_start + monotonically_increasing_id() % {2**33} + 1"


def is_oversized_expr(spark: SparkSession) -> str:
    """Return a SQL predicate matching rows from gzip files larger than the maximum partition size.

    Spark pushes it down to file listing. Each such file gets its own task, so its line numbers start at 1.
    """
    max_partition_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    return f"(endswith(_metadata.file_name, '.gz') AND _metadata.file_size > {max_partition_bytes})"


def repartition_lines(lines_df: DataFrame) -> DataFrame:
    """Repartition lines in blocks, so a file decompressed by a single task can be parsed in parallel."""
    return lines_df.repartition("file_name", expr(f"line_no DIV {LINES_PER_BLOCK}"))
