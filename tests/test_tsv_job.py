"""The file job on real TSV files written by the test."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.errors import AnalysisException

from reelrank import schemas
from reelrank.__main__ import main
from reelrank.plans.job import run_job, store_sink, stored_credits, stored_ranking
from reelrank.sources.tsv import TablePaths, read_tsv
from tests import fixtures

N = "\\N"


def _cell(v):
    return "" if v is None else str(v)


def _write(folder, name, header, rows, compress=False):
    text = "\t".join(header) + "\n" + "".join("\t".join(_cell(v) for v in r) + "\n" for r in rows)
    if compress:
        path = os.path.join(folder, f"{name}.tsv.gz")
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        path = os.path.join(folder, f"{name}.tsv")
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    return path


def _golden_files(spark, folder, compress=False):
    t = fixtures.golden_tables(spark)
    paths = {}
    for name, df in [
        ("ratings", t.ratings),
        ("titles", t.titles),
        ("crew", t.crew),
        ("principals", t.principals),
        ("names", t.people),
    ]:
        header = [f"h_{c}" for c in df.columns]  # header names unlike the schema's
        paths[name] = _write(folder, name, header, [tuple(r) for r in df.collect()], compress)
    return TablePaths(**paths)


@pytest.mark.parametrize("compress", [False, True])
def test_job_on_tsv_files(spark, scratch_dir, compress):
    paths = _golden_files(spark, scratch_dir, compress)
    out = os.path.join(scratch_dir, "reports")
    run_job(spark, paths, sink=store_sink(out))
    ranking = stored_ranking(spark, out).orderBy("rank").collect()
    assert [(r.titleId, r.rankingValue, r.rank) for r in ranking] == fixtures.GOLDEN_RANKING
    credits = stored_credits(spark, out).collect()
    assert sorted(tuple(r) for r in credits) == sorted(fixtures.GOLDEN_CREDITS)


def test_tsv_field_rules(spark, scratch_dir):
    # A ratings file made up for the test, with malformed numbers on purpose.
    path = _write(
        scratch_dir,
        "ratings",
        ["a", "b", "c"],
        [("t1", "7,5", "10"), ("t2", N, "x"), ("t3", "6.0", None), ("t4", "5.0")],
    )
    with open(path, "a", encoding="utf-8") as f:
        f.write("\n" + "t5\t1.0\t2\textra\r\n")
    rows = sorted(read_tsv(spark, path, schemas.RATINGS).collect())
    assert [tuple(r) for r in rows] == [
        ("t1", None, 10),
        ("t2", None, None),
        ("t3", 6.0, None),
        ("t4", 5.0, None),
        ("t5", 1.0, 2),
    ]


def test_missing_file_names_the_path(spark, scratch_dir):
    paths = _golden_files(spark, scratch_dir)
    missing = os.path.join(scratch_dir, "no-such-crew.tsv")
    broken = TablePaths(paths.ratings, paths.titles, missing, paths.principals, paths.names)
    with pytest.raises(AnalysisException, match="no-such-crew"):
        run_job(spark, broken, sink=lambda reports: None)


def test_command_line_stores_reports(spark, scratch_dir):
    paths = _golden_files(spark, scratch_dir)
    out = os.path.join(scratch_dir, "cli")
    main([paths.ratings, paths.titles, paths.crew, paths.principals, paths.names, "--store", out])
    ranking = stored_ranking(spark, out).orderBy("rank").collect()
    assert [(r.titleId, r.rank) for r in ranking] == [(t, k) for t, _, k in fixtures.GOLDEN_RANKING]
