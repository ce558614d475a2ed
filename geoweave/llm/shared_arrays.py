"""Ship read-only number tables to every executor once and map them into memory there."""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from geoweave.session import scratch_path


@dataclass(frozen=True)
class SharedArrays:
    """Named unsigned 32-bit arrays in one file that Spark has sent to the executors."""

    name: str
    places: dict[str, tuple[int, int]]

    def open(self) -> dict[str, np.ndarray]:
        """The arrays, memory-mapped: worker processes of one machine share their pages."""
        flat = np.load(SparkFiles.get(self.name), mmap_mode="r")
        return {key: flat[start:end] for key, (start, end) in self.places.items()}


def share(spark: SparkSession, arrays: dict[str, np.ndarray]) -> SharedArrays:
    """Store ``arrays`` in the shared checkpoint folder and distribute them with the job's files."""
    ends = np.cumsum([0, *map(len, arrays.values())]).tolist()
    written = io.BytesIO()
    np.save(written, np.concatenate(list(arrays.values())).astype(np.uint32))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, "arrays"))
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(written.getvalue())
    out.close()
    spark.sparkContext.addFile(path.toString())
    return SharedArrays(path.getName(), dict(zip(arrays, zip(ends, ends[1:]), strict=False)))
