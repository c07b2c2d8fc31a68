"""How long tables are read and stored between steps."""

import os

from thali.session import SPLIT_SIZE, read_in_small_splits, stored_rows


def test_tasks_read_small_splits_unless_the_session_says_otherwise(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        read_in_small_splits(spark)
        assert int(spark.conf.get(key)) == SPLIT_SIZE
        spark.conf.set(key, "1m")
        read_in_small_splits(spark)
        assert spark.conf.get(key) == "1m"
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def test_stored_rows_take_less_than_a_checkpoint(spark):
    rows = spark.range(20000).selectExpr("id", "'a name that many rows share' AS name", "CAST(NULL AS DATE) AS day")
    stored = stored_rows(rows)
    assert stored.dtypes == rows.dtypes and stored.exceptAll(rows).count() == 0 and stored.count() == 20000
    folder = os.path.dirname(stored.inputFiles()[0].removeprefix("file://"))
    assert sum(os.path.getsize(os.path.join(folder, name)) for name in os.listdir(folder)) < 20 * 20000
