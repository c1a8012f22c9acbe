"""Publishing tables together: old or new version whole, no shuffle of stored tables."""

import pytest
from pyspark.sql import functions as F

from reelrank.sources.published import Publication
from reelrank.sources.tables import table_path


@pytest.fixture
def store(spark, tmp_path):
    spark.range(5).write.parquet(table_path(str(tmp_path), "loaded"))
    return Publication(spark, str(tmp_path), "job", ["loaded"])


def test_a_version_counts_once_it_is_whole(spark, store):
    assert store.current() is None
    with store.new_version() as version:
        version.write("numbers", spark.range(10), ["id"])
        version.write("none", spark.range(0), ["id"])
        assert store.current() is None
    with pytest.raises(RuntimeError):
        with store.new_version() as version:
            version.write("numbers", spark.range(99), ["id"])
            raise RuntimeError("stopped half-way, made up for the test")
    assert store.current().read("numbers").count() == 10
    assert store.current().read("none").count() == 0
    with store.new_version() as version:
        version.write("numbers", spark.range(20), ["id"])
    assert store.current().read("numbers").count() == 20


def test_a_reload_makes_the_version_stale(spark, store, tmp_path):
    with store.new_version() as version:
        version.write("numbers", spark.range(10), ["id"])
    spark.range(7).write.mode("overwrite").parquet(table_path(str(tmp_path), "loaded"))
    assert store.current() is None


def test_joins_do_not_shuffle_stored_tables(spark, store):
    with store.new_version() as version:
        version.write("numbers", spark.range(1000), ["id"])
    asked = spark.range(500).withColumn("id", F.col("id") * 3)
    plan = asked.join(store.current().read("numbers").hint("merge"), "id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
