"""File-system listing and renames through the Hadoop FileSystem of the session.

Listing is metadata work (like partition discovery); it never reads data on the driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, str, bool, int]]:
    """``(name, full path, is_dir, length)`` of the entries directly under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), s.getPath().toString(), bool(s.isDirectory()), int(s.getLen())) for s in fs.listStatus(p)]


def list_files(spark: SparkSession, path: str, recursive: bool = False) -> list[tuple[str, str, int]]:
    """``(name, full path, length)`` of files under ``path``, skipping hidden and marker files."""
    out = []
    for name, full, is_dir, length in list_dir(spark, path):
        if name.startswith(("_", ".")):
            continue
        if is_dir:
            if recursive:
                out.extend(list_files(spark, full, True))
        else:
            out.append((name, full, length))
    return out


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` in one step, replacing a file already at ``dst``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs = d.getFileSystem(conf)
    fs.mkdirs(d.getParent())
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(d.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(fs.makeQualified(s), fs.makeQualified(d), opts)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (staging output only)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)
