"""The landing folder: dated batch folders of JSON-lines files.

Layout: ``<root>/landing/<YYYY-MM-DD>/<source>/<file>``.  Each batch folder
is listed (not recursively); a file is *listed* when its last path component
contains ``.json`` (case matters) and its *stem* is that component up to its
last dot, so ``review.json`` and ``tip.jsonl`` route to review and tip while
``review.json.bak`` (stem ``review.json``) and ``Tip.JSON`` do not.

Lines are read with Spark's text source.  Line numbers are exact and
computed without a per-file sort: each split of a file is a contiguous run
of rows in its partition, so a line's number is the count of lines in the
earlier splits of its file plus its position in its own split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

DEFAULT_BATCHES = "landing/*/*"

# White space for the blank-line test: Unicode white space, as in trimming.
_BLANK = r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]*$"


def name_of(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def stem_of(name: Column) -> Column:
    """The file name up to its last dot (the whole name when it has none)."""
    return F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def is_blank(line: Column) -> Column:
    return line.rlike(_BLANK)


def _relative(path: Column, root: str) -> Column:
    """``path`` relative to ``root``, whatever URI scheme the listing reports."""
    tail = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    return F.regexp_extract(path, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*\Q" + tail + r"\E/(.*)$", 1)


def landing_manifest(spark: SparkSession, root: str, batches: str = DEFAULT_BATCHES) -> DataFrame:
    """Listed files: path (relative to ``root``), name, stem and length in bytes.

    Uses the binaryFile source without selecting ``content``, so file
    contents are never read; the listing itself is distributed by Spark.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.json*")
            .load(f"{root.rstrip('/')}/{batches}/")
            .select("path", "length")
        )
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        files = spark.createDataFrame([], "path string, length bigint")
    rel = _relative(F.col("path"), root)
    return files.select(
        rel.alias("path"), name_of(rel).alias("name"), stem_of(name_of(rel)).alias("stem"),
        F.col("length").cast("bigint").alias("length"),
    )


def read_lines(spark: SparkSession, root: str, paths: list[str] | None = None,
               batches: str = DEFAULT_BATCHES) -> DataFrame:
    """Every line of the listed files: (file_name relative to root, line_no, line).

    ``paths`` (relative to ``root``) restricts the read to those files.
    """
    base = root.rstrip("/")
    if paths is not None:
        if not paths:
            schema = "file_name string, line_no bigint, line string"
            return spark.createDataFrame([], schema)
        src = spark.read.option("lineSep", "\n").text([f"{base}/{p}" for p in paths])
    else:
        try:
            src = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.json*").text(f"{base}/{batches}/")
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
            return spark.createDataFrame([], "file_name string, line_no bigint, line string")
    rows = src.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("fp"),
        F.col("_metadata.file_block_start").alias("bs"),
    )
    return number_lines(rows, root)


def number_lines(rows: DataFrame, root: str) -> DataFrame:
    """(file_name, line_no, line) from text-source rows (line, fp, bs) in scan order.

    ``fp`` and ``bs`` are the file path and split start from ``_metadata``.
    Must be applied to a batch plan straight over the scan, so that each
    split's rows are still contiguous and in order within their partition.
    """
    rows = rows.select("line", "fp", "bs", F.monotonically_increasing_id().alias("mid"))
    splits = rows.groupBy("fp", "bs").agg(F.count(F.lit(1)).alias("n"), F.min("mid").alias("m0"))
    before = Window.partitionBy("fp").orderBy("bs").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    numbered = rows.join(splits, ["fp", "bs"])
    return numbered.select(
        _relative(F.col("fp"), root).alias("file_name"),
        (F.col("offset") + F.col("mid") - F.col("m0") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def with_stem(lines: DataFrame) -> DataFrame:
    return lines.withColumn("stem", stem_of(name_of(F.col("file_name"))))


def batch_date(file_name: Column) -> Column:
    """The batch date: the ``YYYY-MM-DD`` folder in a landing path."""
    d = F.regexp_extract(file_name, r"(?:^|/)(\d{4}-\d{2}-\d{2})/", 1)
    return F.when(d != "", F.try_to_date(d, "yyyy-MM-dd"))


# --- strict parsing of JSON lines ---------------------------------------------------

_END = "end of line"
_NUMBER = "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def json_object(line: Column) -> Column:
    """The line as a VARIANT, NULL unless it is one JSON object and nothing else.

    Spark stops reading at the end of the first value, so the line is read as
    the first element of an array whose second and last element must be the one added here.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), line, F.lit(f', "{_END}"]')))
    alone = (F.try_variant_get(whole, "$[1]", "string") == _END) & F.try_variant_get(whole, "$[2]", "variant").isNull()
    return F.when(_kind(whole, "$[0]").startswith("OBJECT") & alone, F.try_variant_get(whole, "$[0]", "variant"))


def _strict(j: Column, v: Column, field: T.StructField, path: str) -> Column:
    """A field of the parsed struct, NULL when the JSON value has the wrong kind.

    Numbers come from Spark's JSON reading (an integral number fills a double;
    a fraction in a bigint gives NULL).  Text fields must hold a JSON string,
    number fields a JSON number and objects a JSON object; otherwise the field
    is NULL.
    """
    value = j.getField(field.name)
    t = field.dataType
    if isinstance(t, T.StringType):
        return F.when(_kind(v, path) == "STRING", value)
    if isinstance(t, T.StructType):
        inner = [_strict(value, v, f, f"{path}.{f.name}").alias(f.name) for f in t.fields]
        return F.when(_kind(v, path).startswith("OBJECT"), F.struct(*inner))
    if isinstance(t, T.NumericType):
        return F.when(_kind(v, path).rlike(_NUMBER), value)
    return value


def parse_json_lines(lines: DataFrame, schema: T.StructType, line_col: str = "line") -> DataFrame:
    """Add ``is_object`` and the fields of ``schema`` read from each line.

    A line that is not one JSON object gives NULL for every field; absent and
    null fields are NULL; unknown fields are dropped.
    """
    v = json_object(F.col(line_col))
    is_object = v.isNotNull()
    j = F.from_json(F.col(line_col), schema)
    fields = [F.when(is_object, _strict(j, v, f, f"$.{f.name}")).alias(f.name) for f in schema.fields]
    return lines.select("*", is_object.alias("is_object"), *fields)


def string_key_present(v_line: Column, keys: tuple[str, ...]) -> Column:
    """All ``keys`` of the line's JSON object are present, non-null strings."""
    v = json_object(v_line)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.coalesce(_kind(v, f"$.{k}") == "STRING", F.lit(False))
    return cond
