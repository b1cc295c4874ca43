"""Keep the driver of a long-running job within its container's memory limit."""

import ctypes
import gc
import logging
import sys

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


def release_driver_memory(spark: SparkSession) -> None:
    """Release freed memory from the driver's Python process and JVM to the operating system.

    The allocators otherwise retain it, so peak usage from model fitting in Python adds to that
    from query planning and compilation in the JVM. Steps the platform doesn't support are skipped.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
    try:
        _log.info("%s", _trim_native_heap(spark))
    except (Py4JError, PySparkException):
        _log.info("this JVM can't trim its native heap")


def _trim_native_heap(spark: SparkSession) -> str:
    """Run the equivalent of ``jcmd PID System.trim_native_heap`` through JMX."""
    jvm = spark._jvm
    mbean_name = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # The server's implementation class is not public, so look up the method on its interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0], arguments[1] = mbean_name, "systemTrimNativeHeap"
    return invoke.invoke(server, arguments)
