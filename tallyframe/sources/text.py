"""Readers and splitters for delimited text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of every text file under ``path``."""
    return spark.read.text(path)


def _quote_sep(sep: str) -> str:
    return "\\" + sep if sep in ".|*+?^$()[]{}\\" else sep


def typed(text, kind: str):
    """Text as a Spark SQL type; null where it isn't one, or isn't finite."""
    value = text.try_cast(kind)
    finite = F.abs(value) < F.lit(float("inf")) if kind in ("double", "float") else F.lit(True)
    return F.when(finite, value)


def quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """The records (``record``) of text in which a quoted field may hold line
    breaks, each as it stands in its file, read by as many tasks as the files
    have blocks.

    A record ends at a line end with an even number of double quotes before it
    in the file.  The quotes of each block are counted first, so every block
    knows whether it begins inside a field.  Where every line of a block is a
    record, lines are passed on as they are read; only the other blocks are
    sorted, and lines that go on with a record, also one of an earlier block,
    are joined to it.  Double quotes must therefore only stand around fields
    and, doubled, inside them.  Empty records are left out."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        quotes.alias("quotes"))
    earlier_blocks = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(
        F.sum("quotes").alias("own"), F.count_if(F.col("quotes") % 2 == 1).alias("breaks")).select(
        "file", "block", "breaks", F.coalesce(F.sum("own").over(earlier_blocks), F.lit(0)).alias("before"))
    # One row for each block at most, and the scan keeps a list of all blocks anyway.
    broken = F.broadcast(blocks.where("breaks > 0 OR before % 2 = 1").select("file", "block", "before"))
    unbroken = lines.join(broken, ["file", "block"], "left_anti")
    in_block = Window.partitionBy("file", "block").orderBy("line")
    earlier_lines = in_block.rowsBetween(Window.unboundedPreceding, -1)
    placed = (lines.withColumn("line", F.monotonically_increasing_id()).join(broken, ["file", "block"])
              .withColumn("begins", (F.col("before") + F.coalesce(F.sum("quotes").over(earlier_lines), F.lit(0))) % 2 == 0)
              .withColumn("number", F.count_if("begins").over(in_block)))
    whole = F.col("begins") & (F.col("quotes") % 2 == 0)
    last = placed.groupBy("file", "block").agg(F.max("number").alias("number"))
    open_record = F.last(F.when(F.col("number") > 0, F.struct("block", "number")), ignorenulls=True).over(earlier_blocks)
    carried = last.select("file", "block", open_record.alias("carried"))
    parts = placed.where(~whole).join(carried, ["file", "block"]).withColumn(
        "record_id", F.when(F.col("number") > 0, F.struct("block", "number")).otherwise(F.col("carried")))
    joined = parts.groupBy("file", "record_id").agg(
        F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("lines")).select(
        F.array_join(F.transform("lines", lambda line: line["value"]), "\n").alias("record"))
    single = unbroken.select("value").union(placed.where(whole).select("value"))
    return single.select(F.col("value").alias("record")).union(joined).where("record != ''")


def _quoted_fields(columns: list[str], sep: str) -> Column:
    options = {"sep": sep, "escape": '"', "multiLine": "true", "lineSep": "\n", "maxCharsPerColumn": "-1",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return F.from_csv("record", ", ".join(f"`{name}` string" for name in columns), options)


def read_quoted_records(spark: SparkSession, path: str, columns: list[str], record: str, sep: str = ",") -> DataFrame:
    """The fields of quoted text as text columns, and in column ``record``
    each record as it stands in the file.  A missing field is null."""
    fields = quoted_records(spark, path).select(_quoted_fields(columns, sep).alias("fields"), F.col("record").alias(record))
    return fields.select("fields.*", record)


def read_delimited(spark: SparkSession, path: str, sep: str, fields: list, quoted: bool = True) -> DataFrame:
    """Typed table from comma, semicolon, pipe or tab separated text.

    ``fields`` lists (name, Spark SQL type) in file order.  Every field is
    read as text and cast with ``try_cast``, so a bad or missing field is
    null and never drops or fails the row; trailing extra fields (a line
    ending in a separator) are ignored.  ``quoted=False`` splits on every
    separator, quotes included, as a plain string split does.

    In quoted text a double quote inside a field is written twice, and a
    field may hold line breaks.  Text keeps its blanks, and an empty field is
    an empty string.  NaN and infinities are null."""
    if quoted:
        raw = read_quoted_records(spark, path, [name for name, _ in fields], "_record", sep)
        return raw.select(*[typed(F.coalesce(F.col(name), F.lit("")), t).alias(name) for name, t in fields])
    parts = F.split(F.col("value"), _quote_sep(sep), -1)
    return read_lines(spark, path).select(
        *[typed(F.get(parts, i), t).alias(name) for i, (name, t) in enumerate(fields)])


def field_count(line, sep: str):
    """Number of fields of a delimited line, trailing empty fields not
    counted (as a plain split that drops trailing empty strings)."""
    line = F.col(line) if isinstance(line, str) else line
    quoted = _quote_sep(sep)
    trimmed = F.regexp_replace(line, f"(?:{quoted})+$", "")
    return F.when(trimmed == "", F.lit(1)).otherwise(F.size(F.split(trimmed, quoted, -1))).cast("int")


def split_by_field_count(lines: DataFrame, line: str, sep: str, kinds: dict) -> DataFrame:
    """Tag each line of a mixed dump with its field count and the relation
    that count identifies (``kinds``: count -> name; others are 'other')."""
    n = field_count(line, sep)
    kind = F.lit("other")
    for count, name in kinds.items():
        kind = F.when(n == count, F.lit(name)).otherwise(kind)
    return lines.withColumn("n_fields", n).withColumn("kind", kind)


def unescaped(text: Column, marks: dict[str, str]) -> Column:
    """Text in which a backslash and a letter stand for a character: ``marks``
    maps letters to characters, and two backslashes are one."""
    def part(piece: Column) -> Column:
        for letter, char in marks.items():
            piece = F.replace(piece, F.lit("\\" + letter), F.lit(char))
        return piece
    whole = F.array_join(F.transform(F.split(text, r"\\\\", -1), part), "\\")
    return F.when(F.instr(text, "\\") == 0, text).otherwise(whole)


def escaped_fields(line: Column, sep: str) -> Column:
    """The fields of a line in which separators, backslashes, line feeds and
    carriage returns inside fields follow a backslash."""
    quoted = _quote_sep(sep)
    found = F.regexp_extract_all(F.concat(line, F.lit(sep)), F.lit(rf"((?:[^\\{quoted}]++|\\.)*+){quoted}"), 1)
    return F.transform(found, lambda field: unescaped(field, {sep: sep, "n": "\n", "r": "\r"}))


def project_fields(lines: DataFrame, line: str, sep: str, fields: dict, keep_line: bool = False,
                   escaped: bool = False) -> DataFrame:
    """Pick fields by 0-based position from delimited lines (empty lines
    skipped); a missing position gives null.  ``keep_line`` also returns the
    whole line, under its own name.  With ``escaped``, a backslash keeps the
    character after it from separating fields."""
    parts = escaped_fields(F.col(line), sep) if escaped else F.split(F.col(line), _quote_sep(sep), -1)
    return lines.where(F.length(line) > 0).select(
        *[F.col(line)] * keep_line, *[F.get(parts, i).alias(name) for name, i in fields.items()])
