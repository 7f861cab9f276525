"""Dropping repeated lines against a plain version, over several batches and levels of runs."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from bizlens.llm import line_runs
from bizlens.workspace import Workspace
from tests.llm import made

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def bare(line):
    return line.strip(" \t\n\x0b\f\r").translate(LOWER)


def expected(rows):
    holders = defaultdict(list)
    for i, text, *_ in rows:
        for line in {bare(x) for x in (text or "").split("\n")}:
            holders[line].append(-1 if i is None else i)
    result = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(bare(x)) < 40 or len(holders[bare(x)]) < 5 or max(holders[bare(x)]) == (-1 if i is None else i)]
        result.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result, key=str)


def test_repeated_lines(spark):
    own = random.Random(2)
    common = [f"Line {i} that {'many' if i % 2 else 'some'} documents have in common, straße Ä" for i in range(30)] + ["É" * 39, "É" * 40, "short"]
    rows = []
    for i in range(300):
        lines = [own.choice(common) for _ in range(own.randrange(6))] + [made.sentence(own)]
        lines = [own.choice([x, x.upper().replace("SS", "ß"), f" \t{x}\r", f"\xa0{x}"]) for x in lines]
        rows.append((i * i, "\n".join(lines) + own.choice(["", "\n", "\n\n"]), "en", "a"))
    rows += made.ODD + [(None, common[0], "en", "a"), (10**12, "\n".join([common[1], common[1], ""]), "en", "a")]
    found = line_runs.drop_repeated_lines(made.documents(spark, rows))
    assert sorted((tuple(row) for row in found.collect()), key=str) == expected(rows)


def test_batches_do_not_change_the_result(spark):
    line = "a line of well over forty characters, shared by many"
    rows = [(i, f"{line}\n{i}", "en", "a") for i in range(40)]
    for batches in (1, 2, 11):
        found = line_runs.drop_repeated_lines(made.documents(spark, rows), batches=batches)
        assert sorted((tuple(row) for row in found.collect()), key=str) == expected(rows)


def test_runs_merge_into_levels_and_earlier_batches_keep_their_lines(spark):
    runs = line_runs.LineRuns(spark, Workspace.fresh(spark, "lines").table("runs"), fan_in=2)
    for batch in range(5):
        runs.add(spark.range(3).select(F.lit(b"same").alias("hash"), (F.col("id") + 10 * batch).alias("key")).unionByName(
            spark.createDataFrame([(bytes([batch]), batch)], "hash binary, key long")))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    lines = {bytes(row.hash): (row.holder, row.documents) for row in runs.lines().collect()}
    assert lines == {b"same": (2, 15), **{bytes([i]): (i, 1) for i in range(5)}}


def test_empty_table(spark):
    assert line_runs.drop_repeated_lines(made.documents(spark, [])).collect() == []
