"""Repeated lines against a plain count in memory, on rows made up for the test."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from reelrank.llm.line_dedup import LineIndex, long_lines, without_repeated_lines

SCHEMA = "doc_id long, text string, row string, n_lines int"
WHITE_SPACE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_rows():
    rng = random.Random(5)
    pool = [f"Line {i} that stands in a number of documents, É{i}" for i in range(12)] + ["short", "", "é" * 39, "é" * 40]
    rows = [(i, "\n".join(rng.choice(["", "  ", "\t"]) + rng.choice([line, line.upper()]) + rng.choice(["", "\r"]) for line in rng.choices(pool, k=rng.randint(0, 6)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n"), (3, rows[3][1]), (None, pool[0]), (None, pool[0]), (70, "\n".join([pool[0]] * 5000))]
    rows += [(None, "a line that only documents without an id hold")] * 6
    return [(doc_id, text, "clash", 1) for doc_id, text in rows]


def key(line):
    return line.strip(WHITE_SPACE).translate(LOWER)


def expected(rows):
    held = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            if len(line) >= 40:
                held[line].append(-1 if doc_id is None else doc_id)
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        number = -1 if doc_id is None else doc_id
        kept = [x for x in lines if len(held[key(x)]) < 5 or max(held[key(x)]) == number]
        yield doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("batches", [1, 7])
def test_lines_as_counted_in_memory(spark, batches):
    rows = made_up_rows()
    found = without_repeated_lines(spark.createDataFrame(rows, SCHEMA), batches)
    assert collections.Counter(tuple(r) for r in found.select("row.doc_id", "text", "n_lines", "n_dropped").collect()) == collections.Counter(expected(rows))
    assert found.select("row.row").first()[0] == "clash"


def test_no_rows(spark):
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_index_is_compacted_and_skips_settled_lines(spark, tmp_path):
    line = "a line of more than forty characters that all documents hold"
    index = LineIndex(spark, str(tmp_path / "runs"))
    for batch in range(4):
        index.add(long_lines(spark.createDataFrame([(100 - 10 * batch - i, line) for i in range(6)], "doc_id long, text string")))
    assert [len(level) for level in index.levels] == [1, 1]
    (merged,), (last,) = index.levels[1], index.levels[0]
    assert [(r.n, r["last"]) for r in index.runs[merged].collect()] == [(6, 100)]
    assert index.runs[last].count() == 0
    assert [r["last"] for r in index.repeated().collect()] == [100]


def test_lookups_do_not_shuffle_the_runs(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path / "runs"))
    lines = long_lines(spark.createDataFrame([(1, "x" * 50)], "doc_id long, text string"))
    index.add(lines)
    (run,) = index.runs.values()
    joined = lines.groupBy("line").agg(F.count("*")).join(run.hint("merge"), "line", "left_anti")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
