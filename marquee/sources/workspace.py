"""Where jobs write intermediate tables, stream checkpoints and round-trip files.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir``, so that
files outlive a lost executor and are visible to every node.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_SETTING = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session.

    It is ``spark.checkpoint.dir``, or else the folder given to ``SparkContext.setCheckpointDir``.
    """
    root = spark.conf.get(_SETTING, None)
    if root and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    root = root or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"Set {_SETTING} to a folder that all nodes share when you build the session; this job "
            "writes tables or stream checkpoints there."
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the work folder, named for its purpose."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"
