"""Jobs over the landing feed: discover, parse, quarantine, load and merge.

All of them start from the lines of the listed landing files (see
``bizlens.sources.landing``).  A line is parsed against its entity's declared
raw schema; a line that cannot be loaded is quarantined with a reason:

* ``blank``: empty or white space only;
* ``malformed``: not one JSON object;
* ``missing_key``: a key of the entity is absent, null or not a string.

Merges keep, per key, the last valid feed line in (file_name, line_no)
order, found with ``max_by`` so the choice is a partial aggregate and a
key repeated many times never gathers in one task.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.plans.loaders import CONVERTERS, typed_business, typed_users
from bizlens.sources.landing import (
    batch_date, is_blank, json_object, landing_manifest, parse_json_lines, read_lines, string_key_present, with_stem,
)
from bizlens.sources.tables import (
    create_partitioned_table, create_table, overwrite_partitions, overwrite_table,
    replace_files, replace_table,
)
from bizlens.specs import BUSINESS, BY_STEM, ENTITIES, REVIEW, TIP, USERS, TableSpec
from bizlens.workspace import cut_lineage, shared_root

QUARANTINE_SCHEMA = "file_name string, line_no bigint, stem string, reason string, line string"
ORDER = ("file_name", "line_no")


# --- parsing and quarantine ---------------------------------------------------------

def entity_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Non-blank lines of ``spec``'s files, parsed with its raw schema."""
    own = with_stem(lines).where((F.col("stem") == spec.stem) & ~is_blank(F.col("line")))
    return parse_json_lines(own, spec.raw_schema)


def valid_updates(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parsed lines that can be loaded: JSON objects whose keys are strings."""
    parsed = entity_lines(lines, spec)
    ok = F.col("is_object")
    for k in spec.keys:
        ok = ok & F.col(k).isNotNull()
    return parsed.where(ok)


def quarantine_reason(stem: Column, line: Column) -> Column:
    """Why a line of an entity file cannot be loaded, or NULL when it can."""
    keys_ok = F.lit(None).cast("boolean")
    for s, spec in BY_STEM.items():
        keys_ok = F.when(stem == s, string_key_present(line, spec.keys)).otherwise(keys_ok)
    return (
        F.when(is_blank(line), F.lit("blank"))
        .when(json_object(line).isNull(), F.lit("malformed"))
        .when(~keys_ok, F.lit("missing_key"))
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines of entity files that cannot be loaded, with the reason."""
    s = with_stem(lines).where(F.col("stem").isin(*BY_STEM))
    return (
        s.withColumn("reason", quarantine_reason(F.col("stem"), F.col("line")))
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "stem", "reason", "line")
    )


def parse_landing_reviews(lines: DataFrame) -> DataFrame:
    """Every non-blank review line read with the review schema; lines that are
    not JSON objects keep their text in ``corrupt_record``."""
    parsed = entity_lines(lines, REVIEW)
    return parsed.select(
        "file_name", "line_no", *REVIEW.raw_schema.fieldNames(),
        F.when(~F.col("is_object"), F.col("line")).alias("corrupt_record"),
    )


def infer_landing_schemas(lines: DataFrame) -> DataFrame:
    """Per stem, the top-level fields found in its JSON-object lines, each with
    the kind of its non-null values and the number of lines holding it.

    Kinds come from Spark's VARIANT type; whether a number was written without
    fraction or exponent comes from its text.  Lines that are not JSON
    objects are counted under the field ``_corrupt_record``.
    """
    s = with_stem(lines).where(~is_blank(F.col("line")))
    s = s.select("stem", "line", json_object(F.col("line")).isNotNull().alias("obj"))
    values = F.from_json(F.col("line"), "map<string,variant>")
    texts = F.from_json(F.col("line"), "map<string,string>")
    fields = s.where("obj").select("stem", texts.alias("texts"), F.explode(values).alias("field", "value"))
    kinds = fields.select(
        "stem", "field",
        F.schema_of_variant(F.col("value")).alias("k"),
        F.element_at(F.col("texts"), F.col("field")).alias("text"),
    )
    numeric = F.col("k").rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    whole = numeric & F.col("text").rlike(r"^-?\d+$")
    per_field = kinds.groupBy("stem", "field").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("k") != "VOID").alias("nn"),
        F.count_if(whole).alias("n_int"),
        F.count_if(numeric).alias("n_num"),
        F.count_if(F.col("k") == "BOOLEAN").alias("n_bool"),
        F.count_if(F.col("k").startswith("OBJECT")).alias("n_obj"),
        F.count_if(F.col("k").startswith("ARRAY")).alias("n_arr"),
    )
    nn = F.col("nn")
    json_type = (
        F.when(nn == 0, "null").when(F.col("n_int") == nn, "integer").when(F.col("n_num") == nn, "number")
        .when(F.col("n_bool") == nn, "boolean").when(F.col("n_obj") == nn, "object")
        .when(F.col("n_arr") == nn, "array").otherwise("string")
    )
    found = per_field.select("stem", "field", json_type.alias("json_type"), "lines")
    corrupt = (
        s.where(~F.col("obj")).groupBy("stem").agg(F.count(F.lit(1)).alias("lines"))
        .select("stem", F.lit("_corrupt_record").alias("field"), F.lit("string").alias("json_type"), "lines")
    )
    return found.unionByName(corrupt)


# --- loading a landing folder into entity tables ------------------------------------

def ingest_landing_folder(
    spark: SparkSession, root: str, table_name: Callable[[str], str]
) -> DataFrame:
    """Load every listed entity file into its typed table and report each file.

    All files of one stem load together and replace their table's rows;
    tables that no file fills exist empty.  Rerunning with the same folder
    gives the same tables.
    """
    manifest = landing_manifest(spark, root)
    # One pass over the landing files: every non-blank entity line, staged by stem, so
    # each entity load then reads only its own stem's files from the stage.
    staged = f"{shared_root(spark)}/ingest-stage-{uuid.uuid4().hex[:12]}"
    nonblank = with_stem(read_lines(spark, root)).where(F.col("stem").isin(*BY_STEM) & ~is_blank(F.col("line")))
    nonblank.write.partitionBy("stem").parquet(staged)
    lines = spark.read.schema("file_name string, line_no bigint, line string, stem string").parquet(staged)
    for spec in ENTITIES.values():
        name = table_name(spec.table)
        create_table(spark, name, spec.typed_schema, spec.description)
        rows = entity_lines(lines.where(F.col("stem") == spec.stem).drop("stem"), spec) \
            .select(*spec.raw_schema.fieldNames())
        overwrite_table(CONVERTERS[spec.table](rows), name)
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    route = F.create_map(*[x for s, spec in BY_STEM.items() for x in (F.lit(s), F.lit(spec.table))])
    target = F.element_at(route, F.col("stem"))
    report = manifest.join(counts, manifest.path == counts.file_name, "left")
    return report.select(
        F.col("path").alias("file_name"), "stem", target.alias("target_table"),
        F.when(target.isNotNull(), F.lit("loaded")).otherwise(F.lit("skipped")).alias("status"),
        F.when(target.isNotNull(), F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("rows"),
    )


# --- merges ----------------------------------------------------------------------------

def latest_per_key(updates: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """The last update per ``key`` in (file_name, line_no) order."""
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in ORDER]))
    return updates.groupBy(key).agg(last.alias("u")).select("u.*")


def merge_by_key(base: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """One row per key: ``latest``'s row where it has one, else the base row."""
    kept = base.dropDuplicates([key]).join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest.select(*base.columns))


def upsert_reviews(review: DataFrame, lines: DataFrame) -> DataFrame:
    """Reviews (raw columns) merged with new and edited reviews from the feed."""
    cols = REVIEW.raw_schema.fieldNames()
    latest = latest_per_key(valid_updates(lines, REVIEW), "review_id", cols)
    return merge_by_key(review.select(*cols), latest, "review_id")


def upsert_businesses(business: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed businesses merged with newer records from the feed."""
    latest = latest_per_key(valid_updates(lines, BUSINESS), "business_id", BUSINESS.raw_schema.fieldNames())
    return merge_by_key(business, typed_business(latest), "business_id")


def upsert_users(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed users merged with newer records from the feed."""
    latest = latest_per_key(valid_updates(lines, USERS), "user_id", USERS.raw_schema.fieldNames())
    return merge_by_key(users, typed_users(latest), "user_id")


def new_tips(lines: DataFrame) -> DataFrame:
    """Valid tip lines as raw tip rows, with the file and line they came from."""
    return valid_updates(lines, TIP).select(*TIP.raw_schema.fieldNames(), *ORDER)


def append_new_tips(tip: DataFrame, lines: DataFrame) -> DataFrame:
    """Every stored tip plus every valid tip line; nothing merged or removed."""
    return tip.select(*TIP.raw_schema.fieldNames()).unionByName(
        new_tips(lines).select(*TIP.raw_schema.fieldNames()))


# --- business history ------------------------------------------------------------------

TRACKED = ("name", "city", "state", "stars", "review_count", "is_open", "categories")


def business_history(business: DataFrame, lines: DataFrame) -> DataFrame:
    """A dated version history per business: the stored row, then each batch's
    last update, a new version only where a tracked value changes."""
    base = (
        business.select("business_id", *TRACKED).dropDuplicates(["business_id"])
        .select("business_id", F.lit(None).cast("date").alias("valid_from"),
                F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"),
                *TRACKED)
    )
    upd = valid_updates(lines, BUSINESS).withColumn("valid_from", batch_date(F.col("file_name")))
    per_day = (
        upd.groupBy("business_id", "valid_from")
        .agg(F.max_by(F.struct(*ORDER, *TRACKED), F.struct(*ORDER)).alias("u"))
        .select("business_id", "valid_from", "u.*")
    )
    events = base.unionByName(per_day)
    order = Window.partitionBy("business_id").orderBy(F.col("valid_from").asc_nulls_first(), *ORDER)
    values = F.struct(*TRACKED)
    changed = events.withColumn("prev", F.lag(values).over(order)).where(
        F.col("prev").isNull() | ~values.eqNullSafe(F.col("prev")))
    versions = Window.partitionBy("business_id").orderBy(F.col("valid_from").asc_nulls_first(), *ORDER)
    return changed.select(
        "business_id",
        F.row_number().over(versions).cast("int").alias("version"),
        "valid_from",
        F.lead("valid_from").over(versions).alias("valid_to"),
        (F.row_number().over(versions) == F.count(F.lit(1)).over(Window.partitionBy("business_id")))
        .alias("is_current"),
        *TRACKED,
    )


# --- persisted jobs ------------------------------------------------------------------------

def save_quarantine(lines: DataFrame, table: str) -> None:
    """Write the lines that cannot load into ``table``, partitioned by file, so
    re-running a file replaces its quarantine rows instead of adding to them."""
    spark = lines.sparkSession
    create_partitioned_table(spark, table, spark.createDataFrame([], QUARANTINE_SCHEMA).schema, "batch")
    replace_files(quarantine_lines(lines), table, lines.select("file_name").distinct())


def quarantine_job(spark: SparkSession, root: str, tables: Callable[[str], str]) -> DataFrame:
    """Load the landing folder's good lines into the typed entity tables and the
    others into ``tables("quarantine")``, which is returned."""
    lines = cut_lineage(read_lines(spark, root))
    save_quarantine(lines, tables("quarantine"))
    for spec in ENTITIES.values():
        name = tables(spec.table)
        create_table(spark, name, spec.typed_schema, spec.description)
        good = valid_updates(lines, spec).select(*spec.raw_schema.fieldNames())
        overwrite_table(CONVERTERS[spec.table](good), name)
    return spark.table(tables("quarantine")).drop("batch")


def upsert_job(spark: SparkSession, root: str, entity: str, table: str, versions_root: str,
               quarantine_table: str, paths: list[str] | None = None) -> DataFrame:
    """Merge the landing feed's ``entity`` lines into ``table`` (which must exist),
    quarantine the lines that cannot load, and return the table."""
    lines = cut_lineage(read_lines(spark, root, paths))
    save_quarantine(lines, quarantine_table)
    merge = {"review": upsert_reviews, "business": upsert_businesses, "users": upsert_users}[entity]
    replace_table(merge(spark.table(table), lines), table, versions_root)
    return spark.table(table)


def append_tips_job(spark: SparkSession, root: str, tip_table: str,
                    paths: list[str] | None = None) -> DataFrame:
    """Append the feed's valid tip lines to ``tip_table`` without touching its rows.

    The table is partitioned by source (``base`` for rows that were there
    before the feed); each file's rows replace that file's partition, so a
    file appended twice is still appended once.
    """
    lines = cut_lineage(read_lines(spark, root, paths))
    replace_files(new_tips(lines), tip_table, lines.select("file_name").distinct())
    return spark.table(tip_table).drop("batch")


def create_tip_store(spark: SparkSession, tip: DataFrame, tip_table: str) -> None:
    """A source-partitioned tip table holding ``tip`` as its ``base`` partition."""
    if create_partitioned_table(spark, tip_table, TIP.raw_schema, "batch"):
        overwrite_partitions(tip.select(*TIP.raw_schema.fieldNames()).withColumn("batch", F.lit("base")),
                             tip_table)


HISTORY_COLUMNS = ("business_id string, version int, valid_from date, valid_to date, is_current boolean, "
                   "name string, city string, state string, stars double, review_count bigint, "
                   "is_open bigint, categories string")


def business_history_job(spark: SparkSession, root: str, business: DataFrame, history_table: str,
                         versions_root: str) -> DataFrame:
    """Rebuild ``history_table`` from the business rows and every landing batch.

    The history is a pure function of its inputs, so a rerun without a new
    batch writes the same rows."""
    create_table(spark, history_table, spark.createDataFrame([], HISTORY_COLUMNS).schema,
                 "Dated versions of each business")
    replace_table(business_history(business, read_lines(spark, root)), history_table, versions_root)
    return spark.table(history_table)


# --- resumable ingest ----------------------------------------------------------------------

LEDGER_SCHEMA = "file_name string, target_table string, lines_applied bigint, lines_quarantined bigint"
APPLIED = {"review": "review", "business": "business", "user": "users", "tip": "tip"}


def _stem(path: str) -> str:
    """The routing stem of a listed file: its name up to the last dot."""
    name = path.rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[0] if "." in name else name


class StopRequested(Exception):
    """Raised by a stop hook to interrupt a resumable ingest at a chosen point."""


def resume_landing_ingest(
    spark: SparkSession,
    root: str,
    tables: Callable[[str], str],
    versions_root: str,
    files_per_step: int = 1_000,
    stop_hook: Callable[[str], None] | None = None,
) -> DataFrame:
    """Apply listed landing files in file_name order, each once, with a ledger.

    ``tables(name)`` names the review, business, users, tip (source-
    partitioned, see ``create_tip_store``), quarantine and ledger tables; the
    first four must exist.  Files are applied in steps of ``files_per_step``;
    only one step's file names come to the caller.  In a step, quarantine rows and tip rows
    replace their files' partitions, the review, business and users tables
    are merged and swapped in whole, and only then are the step's files
    written to the ledger.  Every part of a step can be repeated without
    changing its outcome, so a run stopped anywhere and started again ends
    with the tables, quarantine and ledger of an uninterrupted run.
    ``stop_hook`` is called with a label before each part, for tests.
    """
    hook = stop_hook or (lambda label: None)
    ledger = tables("ledger")
    create_partitioned_table(spark, ledger, spark.createDataFrame([], LEDGER_SCHEMA).schema, "batch")
    while True:
        done = spark.table(ledger).select(F.col("file_name").alias("path"))
        pending = landing_manifest(spark, root).select("path").join(done, "path", "left_anti")
        paths = [r.path for r in pending.orderBy("path").limit(files_per_step).collect()]
        if not paths:
            break
        # The step's numbered lines are read once and kept in the shared
        # folder; every part of the step below reads them from there.
        lines = cut_lineage(with_stem(read_lines(spark, root, paths)))
        hook("quarantine")
        save_quarantine(lines, tables("quarantine"))
        hook("tip")
        replace_files(new_tips(lines), tables("tip"), lines.select("file_name").distinct())
        stems = {_stem(p) for p in paths}
        for entity, merge in (("review", upsert_reviews), ("business", upsert_businesses), ("users", upsert_users)):
            hook(entity)
            if ENTITIES[entity].stem in stems:
                replace_table(merge(spark.table(tables(entity)), lines), tables(entity), versions_root)
        hook("ledger")
        applied = F.create_map(*[x for s, t in APPLIED.items() for x in (F.lit(s), F.lit(t))])
        stats = lines.select(
            "file_name", "stem", "line",
            quarantine_reason(F.col("stem"), F.col("line")).alias("reason"),
        ).withColumn("entity", F.col("stem").isin(*BY_STEM))
        per_file = stats.groupBy("file_name", "stem").agg(
            F.count_if(F.col("entity") & F.col("reason").isNotNull()).alias("lines_quarantined"),
            F.count_if(F.col("reason").isNull() & ~is_blank(F.col("line"))).alias("ok"),
        )
        target = F.element_at(applied, F.col("stem"))
        rows = spark.createDataFrame([(p,) for p in paths], "file_name string").join(per_file, "file_name", "left")
        overwrite_partitions(rows.select(
            "file_name", target.alias("target_table"),
            F.when(target.isNotNull(), F.coalesce(F.col("ok"), F.lit(0))).otherwise(F.lit(0))
            .cast("bigint").alias("lines_applied"),
            F.coalesce(F.col("lines_quarantined"), F.lit(0)).cast("bigint").alias("lines_quarantined"),
            F.col("file_name").alias("batch"),
        ), ledger)
    return spark.table(ledger).drop("batch")


# --- the whole run: load the folder, then every report ----------------------------------

def run_reports(spark: SparkSession, tables: Callable[[str], str],
                reports: dict[str, Callable[[dict[str, DataFrame]], DataFrame]]) -> DataFrame:
    """Run each report over the loaded tables on its own, save its result as a
    table of its name, and record 'ok' with the row count or 'failed'."""
    loaded = {name: spark.table(tables(name)) for name in ENTITIES}
    outcome = []
    for name, report in reports.items():
        try:
            report(loaded).write.mode("overwrite").saveAsTable(tables(name))
            outcome.append((name, "ok", spark.table(tables(name)).count()))
        except Exception:
            logging.getLogger(__name__).exception("report %s failed", name)
            outcome.append((name, "failed", None))
    return spark.createDataFrame(outcome, "report string, status string, rows bigint")


def nine_reports() -> dict[str, Callable[[dict[str, DataFrame]], DataFrame]]:
    from bizlens.plans import reports as r

    return {
        "business_activity": lambda t: r.business_activity(t["business"], t["photo"], t["tip"], t["checkin"], t["review"]),
        "review_authors": lambda t: r.review_authors(t["users"], t["review"], t["business"]),
        "business_photos": lambda t: r.business_photos(t["photo"], t["business"]),
        "category_lists": lambda t: r.category_lists(t["business"]),
        "weekend_reviews": lambda t: r.weekend_reviews(t["business"], t["review"]),
        "elite_years": lambda t: r.elite_years(t["users"]),
        "user_tip_rows": lambda t: r.user_tip_rows(t["users"], t["tip"]),
        "working_hours": lambda t: r.working_hours(t["business"]),
        "user_max_reviews": lambda t: r.user_max_reviews(t["users"]),
    }


def run_all_reports(spark: SparkSession, root: str, tables: Callable[[str], str]) -> DataFrame:
    """Load the landing folder into the entity tables, then run the nine reports."""
    ingest_landing_folder(spark, root, tables)
    return run_reports(spark, tables, nine_reports())


# --- opening-hours changes ---------------------------------------------------------------

def hours_change_history(business: DataFrame, lines: DataFrame) -> DataFrame:
    """Per business and landing batch, the weekdays whose opening-hours text
    differs from the business's previous version (the stored row, then each
    earlier batch's last update, as in ``business_history``).

    The window per business runs over its versions, one per batch, so its
    size follows the number of batches, not the number of rows.
    """
    from bizlens.specs import DAYS

    hours = F.struct(*[F.col("hours").getField(d).alias(d) for d in DAYS])
    base = (
        business.select("business_id", hours.alias("h")).dropDuplicates(["business_id"])
        .select("business_id", F.lit(None).cast("date").alias("batch_date"),
                F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), "h")
    )
    upd = valid_updates(lines, BUSINESS).withColumn("batch_date", batch_date(F.col("file_name")))
    per_batch = (
        upd.groupBy("business_id", "batch_date")
        .agg(F.max_by(F.struct(*ORDER, hours.alias("h")), F.struct(*ORDER)).alias("u"))
        .select("business_id", "batch_date", "u.file_name", "u.line_no", "u.h")
    )
    w = Window.partitionBy("business_id").orderBy(F.col("batch_date").asc_nulls_first(), *ORDER)
    versions = base.unionByName(per_batch).withColumn("prev", F.lag("h").over(w)) \
        .where(F.col("prev").isNotNull() & F.col("batch_date").isNotNull())
    days = F.array(*[F.struct(F.lit(d).alias("day"), F.col("prev").getField(d).alias("old_hours"),
                              F.col("h").getField(d).alias("new_hours")) for d in DAYS])
    return (
        versions.select("business_id", "batch_date", F.inline(days))
        .where(~F.col("old_hours").eqNullSafe(F.col("new_hours")))
    )


# --- review edits -------------------------------------------------------------------------

def review_edit_log(review: DataFrame, lines: DataFrame) -> DataFrame:
    """Per stored review that the feed edits: the stored stars and text length
    against the latest edit's, and how many feed lines edited it.

    Edits are valid review lines (as in ``upsert_reviews``) whose review_id
    is already stored; the latest is the last in (file_name, line_no) order.
    """
    upd = valid_updates(lines, REVIEW)
    latest = upd.groupBy("review_id").agg(
        F.max_by(F.struct("stars", "text"), F.struct(*ORDER)).alias("u"),
        F.count(F.lit(1)).alias("edits"),
    )
    stored = review.select("review_id", "stars", "text").distinct()
    return stored.join(latest, "review_id").select(
        "review_id",
        F.col("stars").alias("stored_stars"),
        F.col("u.stars").alias("edited_stars"),
        (F.col("u.stars") - F.col("stars")).alias("stars_change"),
        F.length("text").cast("bigint").alias("stored_text_length"),
        F.length("u.text").cast("bigint").alias("edited_text_length"),
        "edits",
    )
