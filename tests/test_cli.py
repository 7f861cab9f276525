"""The command line loads and validates a folder into a named database."""

from __future__ import annotations

import uuid

from bizlens.__main__ import main


def test_load_then_validate(spark, sf0001, capsys):
    db = f"cli_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{spark.conf.get('spark.checkpoint.dir')}/{db}'")
    main(["load", sf0001, "--database", db])
    assert "review:" in capsys.readouterr().out
    assert spark.table(f"{db}.business").count() > 0
    main(["validate", sf0001, "--database", db])
    assert spark.table(f"{db}.validation").count() == 16
