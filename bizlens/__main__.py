"""Command line: run the main jobs against a folder, writing catalog tables.

    python -m bizlens load RAW_FOLDER [--database DB]
    python -m bizlens ingest LANDING_ROOT [--database DB]
    python -m bizlens reports LANDING_ROOT [--database DB]
    python -m bizlens validate RAW_FOLDER [--database DB]

Tables are written to database DB (created if missing) in the session's
warehouse.  Session settings (master, shuffle partitions, the shared
``spark.checkpoint.dir``) come from ``spark-submit`` or spark-defaults.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bizlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=["load", "ingest", "reports", "validate"])
    parser.add_argument("folder", help="raw collections folder, or landing root for ingest/reports")
    parser.add_argument("--database", default="bizlens")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"bizlens-{args.job}").getOrCreate()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{args.database}`")

    def table(name: str) -> str:
        return f"`{args.database}`.`{name}`"

    if args.job == "load":
        from bizlens.plans.loaders import load_entity
        from bizlens.sources.raw import read_raw
        from bizlens.specs import ENTITIES

        for name, spec in ENTITIES.items():
            rows = load_entity(read_raw(spark, args.folder, name), spec, table(name)).count()
            print(f"{name}: {rows} rows")
    elif args.job == "ingest":
        from bizlens.plans.landing import ingest_landing_folder

        ingest_landing_folder(spark, args.folder, table).show(truncate=False)
    elif args.job == "reports":
        from bizlens.plans.landing import run_all_reports

        run_all_reports(spark, args.folder, table).show(truncate=False)
    else:
        from bizlens.plans.loaders import typed_tables
        from bizlens.plans.quality import save_validation, validate_tables

        names = ("business", "users", "review", "tip", "photo", "checkin")
        frames = dict(zip(names, typed_tables(spark, args.folder, *names)))
        save_validation(validate_tables(frames), table("validation")).show(truncate=False)


if __name__ == "__main__":
    main()
