"""Text line files with their file order, and the TSV and label-file formats.

Text scans have no row index, yet several jobs need "the last line wins" or a
record's position in its file. ``number_lines`` numbers lines the way
``zipWithIndex`` does, without moving the lines: a small per-block count gives
each input split its starting line number, and rows are numbered inside the
split from ``monotonically_increasing_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crawlkb.functions.literals import decode_strings, print_strings
from crawlkb.session import ship_package
from crawlkb.sources.stages import write_stage

# The most input splits whose line offsets are shipped to every task.
MAX_BROADCAST_BLOCKS = 2_000_000

LABEL_FILE_SCHEMA = StructType([StructField("label", StringType(), True), StructField("entity_id", StringType(), True)])


def number_lines(
    lines: DataFrame, value: str = "value", start: int = 1, drop_leading_empty: bool = False
) -> DataFrame:
    """Number the rows of a text scan in file order: ``(file, line_no, <value>)``.

    ``lines`` must come straight from a file source, so that ``_metadata`` and the
    split order are available. With ``drop_leading_empty`` an empty first line of a
    file is removed and the numbering starts after it.
    """
    base = lines.select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col(value),
    )
    blocks = base.groupBy("_path", "_block").agg(
        F.min("_mid").alias("_first_mid"),
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.col(value) == "", F.col("_mid")).alias("_first_empty"),
    )
    per_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    file_w = Window.partitionBy("_path")
    lead_empty = F.max(F.when((F.col("_block") == 0) & F.col("_first_empty"), 1).otherwise(0)).over(file_w)
    blocks = blocks.select(
        "_path",
        "_block",
        "_first_mid",
        (F.coalesce(F.sum("_n").over(per_file), F.lit(0)) - (lead_empty if drop_leading_empty else F.lit(0))).alias(
            "_offset"
        ),
    )
    blocks = blocks.cache()
    if blocks.count() <= MAX_BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    numbered = base.join(blocks, ["_path", "_block"]).select(
        "file",
        (F.col("_offset") + (F.col("_mid") - F.col("_first_mid")) + F.lit(start)).alias("line_no"),
        F.col(value),
        ((F.col("_block") == 0) & (F.col("_mid") == F.col("_first_mid"))).alias("_is_first"),
    )
    if drop_leading_empty:
        numbered = numbered.where(~(F.col("_is_first") & (F.col(value) == "")))
    return numbered.drop("_is_first")


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read text files as ``(file, line_no, line)`` with 1-based line numbers in file order."""
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return number_lines(reader.text(path), start=1).withColumnRenamed("value", "line")


def write_tsv(df: DataFrame, columns: list[str], path: str, mode: str = "error") -> None:
    """Write columns tab-separated, one line per row: no header, no quoting, NULL as ''."""
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_label_file(labels: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``label TAB entity_id`` lines, newline-terminated, nothing quoted or trimmed."""
    write_tsv(labels, ["label", "entity_id"], path, mode)


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a label file with the explicit two-column schema ``(label, entity_id)``.

    Each line splits at its first tab; spaces, quotes and non-ASCII letters survive.
    """
    parts = F.split(F.col("value"), "\t", 2)
    df = spark.read.option("lineSep", "\n").text(path).select(
        F.get(parts, 0).alias("label"),
        F.get(parts, 1).alias("entity_id"),
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LABEL_FILE_SCHEMA.fields])


MENTION_FIELDS = ("doc_id", "surface", "ent_type")
RELATION_FIELDS = ("doc_id", "subject", "object_type", "object")
TYPE_FIELDS = ("ent_type", "object_type")  # may be missing


def write_tuples(rows: DataFrame, path: str, fields: tuple[str, ...], append: bool = False) -> None:
    """Write a stage file of printed tuples, one line per row, as a new file or in addition to an earlier one."""
    ship_package(rows.sparkSession)
    rows.select(print_strings(*fields).alias("value")).write.mode("append" if append else "error").text(path)


def read_tuples(spark: SparkSession, path: str, fields: tuple[str, ...]) -> DataFrame:
    """Read a stage file of printed tuples: ``(file, line_no, line)`` and one column per field.

    ``MENTION_FIELDS`` and ``RELATION_FIELDS`` name those of the mention and relation
    stages. A type may be ``None``. An unreadable line has NULL in every field.
    """
    ship_package(spark)
    optional = tuple(i for i, name in enumerate(fields) if name in TYPE_FIELDS)
    found = read_lines(spark, path, "\n").withColumn("values", decode_strings("line", len(fields), optional))
    return found.select("file", "line_no", "line", *[F.get("values", i).alias(name) for i, name in enumerate(fields)])


def load_tuples(spark: SparkSession, path: str, fields: tuple[str, ...], name: str) -> DataFrame:
    """Load a stage file of printed tuples as the stage table ``name``, so that later jobs can start from it.

    Lines that are no such tuple go to the stage table ``<name>-rejects``, with file and line number.
    """
    found = read_tuples(spark, path, fields).cache()
    write_stage(found.where(F.col(fields[0]).isNull()).select("file", "line_no", "line"), f"{name}-rejects")
    loaded = write_stage(found.where(F.col(fields[0]).isNotNull()).select(*fields), name)
    found.unpersist()
    return loaded
