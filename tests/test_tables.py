"""Table lifecycle: lake copies, external and native tables, guarded appends, publishing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from routelake.plans import tables as table_jobs
from routelake.sinks import lake
from tests.oracle import assert_same_bag


@pytest.fixture
def db(spark):
    run_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return lake.create_run_database(spark, f"{run_dir}/warehouse"), run_dir


def _kv(spark, rows):
    return spark.createDataFrame(rows, "k bigint, v string")


def test_lake_external_native(spark, db):
    name, run_dir = db
    uri = f"{run_dir}/lake/t"
    for rows in ([(1, "a"), (2, "b")], [(3, "c")]):
        lake.parquet_sink(_kv(spark, rows), uri)
        ext = lake.external_table(spark, f"{name}.t_external", uri)
        lake.materialize_table(spark, ext, f"{name}.t")
    assert sorted(spark.table(f"{name}.t").collect()) == [(3, "c")]
    # Replace the lake copy again without the copy step: external changes, native does not.
    lake.parquet_sink(_kv(spark, [(4, "d")]), uri, f"{name}.t_external")
    assert sorted(spark.table(f"{name}.t_external").collect()) == [(4, "d")]
    assert sorted(spark.table(f"{name}.t").collect()) == [(3, "c")]


def test_create_if_absent_keeps_existing(spark, db):
    name, _ = db
    t = f"{name}.kv"
    lake.create_table_if_absent(spark, t, _kv(spark, [(1, "a")]))
    lake.append_table(spark, t, _kv(spark, [(1, "a")]))
    lake.create_table_if_absent(spark, t, spark.createDataFrame([("x",)], "other string"))
    assert spark.table(t).columns == ["k", "v"] and spark.table(t).count() == 1
    assert lake.required_columns(spark, t) == ["k", "v"]


def test_append_doubles_and_guards(spark, db):
    name, _ = db
    t = f"{name}.kv"
    df = _kv(spark, [(1, "a"), (2, "b")])
    lake.create_table_if_absent(spark, t, df)
    lake.append_table(spark, t, df)
    lake.append_table(spark, t, df)
    assert spark.table(t).count() == 4
    with pytest.raises(Exception):
        lake.append_table(spark, t, _kv(spark, [(3, None)]))
    with pytest.raises(ValueError):
        lake.append_table(spark, t, spark.createDataFrame([(1.7, "x")], "k double, v string"))
    assert spark.table(t).count() == 4


def test_publish_fails_then_overwrites(spark, db):
    name, _ = db
    t = f"{name}.fact"
    lake.publish_table(_kv(spark, [(1, "a")]), t)
    with pytest.raises(Exception):
        lake.publish_table(_kv(spark, [(2, "b")]), t)
    lake.publish_table(_kv(spark, [(2, "b")]), t, mode="overwrite")
    assert spark.table(t).collect() == [(2, "b")]


@pytest.mark.parametrize("name", ["land_flights_table", "append_airports_required", "build_fact_flights"])
def test_table_jobs_match_sql(spark, sf001, name):
    assert_same_bag(getattr(table_jobs, name)(spark, sf001), getattr(table_jobs, name.upper() + "_SQL"), sf001)


def test_land_twice_not_doubled(spark, sf0001, db):
    name, run_dir = db
    from routelake.sources import tables
    flights = tables.flights(spark, sf0001)
    for _ in range(2):
        t = table_jobs.land_flights(spark, flights, f"{run_dir}/lake/flights", name)
    assert spark.table(t).count() == flights.count()
    assert spark.table(t).where(F.col("Flight").isNull()).count() == 0


def test_registering_files_of_a_known_layout_lists_them_once(spark, scratch):
    """Each listing is a job of its own here. The odd names are made up to need quoting."""
    df = spark.range(3).withColumnRenamed("id", "a`b c")
    df.write.parquet(f"{scratch}/it's/t")
    database = lake.create_run_database(spark, f"{scratch}/warehouse")
    threshold, group = "spark.sql.sources.parallelPartitionDiscovery.threshold", f"listing {scratch}"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, 0)
    spark.sparkContext.setJobGroup(group, "listing")
    try:
        name = lake.external_table(spark, f"{database}.t", f"{scratch}/it's/t", df.schema)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    finally:
        spark.conf.set(threshold, before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 1
    assert sorted(row["a`b c"] for row in spark.table(name).collect()) == [0, 1, 2]
