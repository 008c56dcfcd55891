"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from siltworks.session import new_scratch_path
from siltworks.sources.storage import Storage

_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending an Arrow batch to Python creates several copies of it, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


class Workspace:
    """Context manager for one operator call's tables. Temporary tables are deleted on exit.

    Shuffle files are no longer needed once a table is written, so they are cleaned up immediately.
    An operator's peak disk usage is then that of its largest step, not the sum of all steps.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._storage = Storage(spark, new_scratch_path(spark, label))
        self._temporary: list[str] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        while self._temporary:
            self._storage.discard(self._temporary.pop())

    def folder(self) -> str:
        """Return a new temporary path that is deleted when the context exits."""
        self._temporary.append(self._storage.new_folder(f"{self._storage.root}/step"))
        return self._temporary[-1]

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` as a temporary table that is deleted when the context exits."""
        return self._written(rows, self.folder())

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` as a table the operator's result can read after the context exits."""
        return self._written(
            rows, self._storage.new_folder(f"{self._storage.root}/result")
        )

    def _written(self, rows: DataFrame, folder: str) -> DataFrame:
        conf = rows.sparkSession.conf
        original_conf = {key: conf.get(key) for key in _WRITE_CONF}
        for key, value in _WRITE_CONF.items():
            conf.set(key, value)
        try:
            rows.write.parquet(folder)
        finally:
            for key, value in original_conf.items():
                conf.set(key, value)
        release_jvm_memory(rows.sparkSession)
        return self._storage.read([folder], rows)


def release_jvm_memory(spark: SparkSession) -> bool:
    """Ask the driver JVM to release freed native memory to the OS; return whether it is supported.

    Compiling the planner's code uses hundreds of megabytes off-heap, which the C allocator retains
    after they are freed. Over many queries this can reach the container's memory limit.
    Equivalent to ``jcmd System.trim_native_heap``, available in recent JVMs on Linux.
    """
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # The implementation class is private to its module, so invoke through the interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
    except Py4JJavaError:
        return False
    return True
