"""Text files with names of their own, one for each value of a column."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_named_text(lines: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write ``value`` into the files that ``file`` names, below ``path``, sorted by ``order``.

    Names that end in ``.gz`` give gzipped files. Each file is written by one task, which
    sorts on disk if need be, into a folder made for this call. The files then move to
    their names one after another, which takes no copying.
    """
    spark = lines.sparkSession
    names = [row["file"] for row in lines.select("file").distinct().orderBy("file").collect()]
    if not names:
        return
    numbers = F.broadcast(spark.createDataFrame(list(enumerate(names)), "file_no int, file string"))
    numbered = lines.join(numbers, "file").select("file_no", "file", *order, "value")
    tasks = min(len(names), int(spark.conf.get("spark.sql.shuffle.partitions")))
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    staging = f"{path.rstrip('/')}/_parts-{uuid.uuid4().hex}"
    for codec in ("gzip", "none"):
        mine = numbered.where(F.col("file").endswith(".gz") == F.lit(codec == "gzip"))
        ordered = mine.repartition(tasks, "file_no").sortWithinPartitions("file_no", *order)
        ordered.select("file_no", "value").write.partitionBy("file_no").option("compression", codec).text(f"{staging}/{codec}")
    files = paths(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for number, name in enumerate(names):
        folder = f"{staging}/{'gzip' if name.endswith('.gz') else 'none'}/file_no={number}"
        (part,) = (status.getPath() for status in files.listStatus(paths(folder)))
        if files.exists(paths(f"{path}/{name}")) or not files.rename(part, paths(f"{path}/{name}")):
            raise FileExistsError(f"{path}/{name}")
    files.delete(paths(staging), True)
