"""Statistics and catalogue jobs against their reference SQL, on clean and dirty tables."""

import pytest

from reelrank.plans import statistics
from tests.oracle import assert_same


def test_year_month_boundaries(spark):
    from pyspark.sql import functions as F

    from reelrank.functions.time import year_month

    rows = spark.createDataFrame([(1704067199,), (1704067200,)], "ts long").select(year_month(F.col("ts")).alias("ym")).collect()
    assert [r.ym for r in rows] == [202312, 202401]


def test_histogram_hand_case(spark):
    from reelrank.operators.statistics import rating_histogram

    df = spark.createDataFrame([(1, 1, s, 0) for s in (0.5, 3.0, 3.0, 5.0, 0.0, 10.0)], "uid long, mid long, score double, ts long")
    assert rating_histogram(df).collect()[0].counts == [1, 0, 0, 0, 0, 2, 0, 0, 0, 1]


def test_release_date_forms(spark):
    from pyspark.sql import functions as F

    from reelrank.operators.statistics import release_date

    df = spark.createDataFrame([("April 1, 2010",), ("September 1, 1999",), ("2010-04-01",), ("unknown",), ("",), (None,), ("February 30, 2001",)], "issue string")
    got = [r.d for r in df.select(release_date(F.col("issue")).alias("d")).collect()]
    assert [str(x) if x else None for x in got] == ["2010-04-01", "1999-09-01", None, None, None, None, None]


def test_compute_statistics_counts(spark, folder):
    rows = {r.table_name: r.row_count for r in statistics.compute_statistics(spark, folder).collect()}
    assert rows["rating_counts"] == statistics.rating_counts(spark, folder).count()
    assert rows["monthly_rating_counts"] == statistics.monthly_rating_counts(spark, folder).count()
    assert rows["average_scores"] == statistics.average_scores(spark, folder).count()
    assert rows["genre_top_items"] == statistics.genre_top_items(spark, folder).count()


def test_genre_top_lists_sql(spark, folder, duck):
    assert_same(statistics.genre_top_lists(spark, folder), duck, statistics.GENRE_TOP_LISTS_SQL)
