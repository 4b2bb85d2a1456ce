"""Validation of warehouse storage backends, and session-scoped mounts."""

from uuid import uuid4

from pyspark.sql import SparkSession

from tripflow.filesystem import FileSystem

# Allowlist of additional schemes known to rename folders atomically, such as gs with a hierarchical namespace.
ATOMIC_SCHEMES_KEY = "spark.tripflow.atomicRenameSchemes"

# Object stores that rename a folder by copying its files one by one.
_COPYING_SCHEMES = frozenset(
    {"s3", "s3a", "s3n", "gs", "oss", "obs", "cos", "cosn", "swift", "wasb", "wasbs"}
)
# Azure accounts rename atomically if they have a hierarchical namespace, and only those accounts support ACLs.
_AZURE_SCHEMES = frozenset({"abfs", "abfss"})
_ACL_CAPABILITY = "fs.capability.paths.acls"


class UnsafeStoreError(ValueError):
    """Raised when a store lacks atomic renames, so a crash could leave a folder partially renamed."""


def open_safe_store(spark: SparkSession, path: str) -> FileSystem:
    """Return a path's file system after checking that its renames are atomic. Resolves mounts and writes nothing."""
    allowed_schemes = set(
        spark.conf.get(ATOMIC_SCHEMES_KEY, "").lower().replace(",", " ").split()
    )
    unsafe_schemes = _COPYING_SCHEMES - allowed_schemes
    resolved_path = path
    if _scheme(path) not in unsafe_schemes:
        fs = FileSystem(spark, path)
        resolved_path = fs.resolve(path)
        is_flat_namespace = _scheme(
            resolved_path
        ) in _AZURE_SCHEMES - allowed_schemes and not fs.offers(path, _ACL_CAPABILITY)
        if _scheme(resolved_path) not in unsafe_schemes and not is_flat_namespace:
            return fs
    raise UnsafeStoreError(
        f"{path} is on a store without atomic renames ({_scheme(resolved_path)}); use HDFS, ADLS Gen2 or a shared disk, "
        f"or list the scheme in {ATOMIC_SCHEMES_KEY} if this store does have them"
    )


def mount(spark: SparkSession, folder: str) -> str:
    """Mount a folder on any store at a new viewfs:// URI, which only this session's Hadoop configuration resolves."""
    fs = FileSystem(spark, folder)
    mount_table = f"tripflow-{uuid4().hex}"
    spark.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./store", fs.qualify(folder)
    )
    return f"viewfs://{mount_table}/store"


def _scheme(path: str) -> str:
    return path.partition(":")[0].lower()
