"""Reading a lakehouse layer folder whatever its writer left in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labtrail.sources.csv import read_csv_files
from labtrail.sources.files import list_files


class LayerFormatError(ValueError):
    """Raised for a folder with no data file or with files of another format."""


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def layer_files(spark: SparkSession, folder: str) -> tuple[str, list[str]]:
    """('parquet' or 'csv', files): Parquet wins over CSV; markers and checksums are ignored."""
    names = [(p, _name(p)) for p, _ in list_files(spark, folder)]
    data = [(p, n) for p, n in names
            if not (n == "_SUCCESS" or n.lower().endswith(".crc") or n.startswith("."))]
    parquet = [p for p, n in data if n.lower().endswith(".parquet")]
    csv = [p for p, n in data if n.lower().endswith(".csv")]
    other = [n for p, n in data if not n.lower().endswith((".parquet", ".csv"))]
    if other:
        raise LayerFormatError(f"unsupported files in {folder}: {', '.join(sorted(other)[:5])}")
    if parquet:
        return "parquet", sorted(parquet)
    if csv:
        return "csv", sorted(csv)
    raise LayerFormatError(f"no data file in {folder}")


_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4, T.FloatType: 5,
         T.DoubleType: 6}


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    ra, rb = _RANK.get(type(a)), _RANK.get(type(b))
    if ra and rb:
        return a if ra >= rb else b
    raise LayerFormatError(f"incompatible column types {a.simpleString()} and {b.simpleString()}")


def _agreeing(spark: SparkSession, files: list[str]) -> list[tuple[T.StructType, list[str]]]:
    """Runs of ``files`` whose schemas merge, each with the merged schema.

    A run that doesn't merge is halved, so parts of a kind that lie together are looked at together.
    """
    try:
        return [(spark.read.option("mergeSchema", "true").parquet(*files).schema, files)]
    except Exception as exc:
        if len(files) == 1 or ("CANNOT_MERGE" not in str(exc) and "Failed to merge" not in str(exc)):
            raise
    half = len(files) // 2
    return _agreeing(spark, files[:half]) + _agreeing(spark, files[half:])


def read_parquet_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """Read Parquet parts, widening numeric columns whose types differ between parts.

    The usual case is one schema and a single scan.  Only when the parts
    disagree are they grouped by schema, each group read with its own schema
    and cast to the widest type, then unioned by name.
    """
    agreeing = _agreeing(spark, files)
    if len(agreeing) == 1:
        return spark.read.schema(agreeing[0][0]).parquet(*files)
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for schema, paths in agreeing:
        groups.setdefault(schema.json(), (schema, []))[1].extend(paths)
    wide: dict[str, T.DataType] = {}
    order: list[str] = []
    for schema, _ in groups.values():
        for field in schema.fields:
            if field.name not in wide:
                order.append(field.name)
                wide[field.name] = field.dataType
            else:
                wide[field.name] = _wider(wide[field.name], field.dataType)
    parts = []
    for schema, paths in groups.values():
        df = spark.read.schema(schema).parquet(*paths)
        parts.append(df.select(*[
            (F.col(n).cast(wide[n]) if n in df.columns else F.lit(None).cast(wide[n])).alias(n)
            for n in order]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Read a layer folder: all Parquet files if any, else all CSV files (headed, as text, aligned by name)."""
    kind, files = layer_files(spark, folder)
    if kind == "parquet":
        return read_parquet_files(spark, files)
    return read_csv_files(spark, files, rename=str.strip).drop("file_path", "line_no")
