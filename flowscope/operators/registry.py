"""Versions of saved models, and which of them is in service.

``versions/`` has one folder for each saved model. Each promotion is a small numbered file under
``promotions/``, and the one with the highest number names the version in service. A promotion is
written aside and then moved to the next number, which fails if that number is taken. So readers
see the old version or the new one, and of two promotions at once only one succeeds.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from flowscope.session import write_text


class ModelRegistry:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _hadoop_path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _promotions(self) -> list[str]:
        folder = self._hadoop_path(f"{self.path}/promotions")
        fs = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(n for n in names if n.isdigit())

    def new_version(self) -> str:
        """A folder for a model that isn't saved yet."""
        return f"{self.path}/versions/{uuid.uuid4().hex}"

    def in_service(self) -> dict | None:
        """The last promotion: the model's folder as ``version``, and what was noted with it."""
        done = self._promotions()
        return json.loads(self.spark.read.text(f"{self.path}/promotions/{done[-1]}").first()["value"]) if done else None

    def promote(self, version: str, **notes) -> None:
        """Put a saved version into service."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        number = int((self._promotions() or ["0"])[-1]) + 1
        aside = self._hadoop_path(f"{self.path}/promotions/_{uuid.uuid4().hex}")
        write_text(self.spark, aside.toString(), json.dumps({"version": version, **notes}, sort_keys=True))
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(aside.toUri(), conf)
        options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        files.rename(aside, self._hadoop_path(f"{self.path}/promotions/{number:08d}"), options)
