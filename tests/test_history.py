"""Station information history: versions, and merging new rows into the history table."""

from dockline.plans.stations import HISTORY_COLUMNS, info_versions, merge_info_history
from dockline.session import new_output_dir

INFO = "station_id STRING, name STRING, latitude DOUBLE, longitude DOUBLE, last_updated BIGINT"


def test_returning_to_an_old_name_opens_a_new_version(spark):
    rows = [("1", "A", 1.0, 1.0, 10), ("1", "A", 1.0, 1.0, 20), ("1", "B", 1.0, 1.0, 30), ("1", "A", 1.0, 1.0, 40)]
    out = info_versions(spark.createDataFrame(rows, INFO)).orderBy("valid_from").collect()
    assert [(r.name, r.valid_from, r.valid_to, r.is_current) for r in out] == [
        ("A", 10, 30, False), ("B", 30, 40, False), ("A", 40, None, True)]


def test_merging_batches_equals_the_full_history(spark, data_dir):
    from dockline.plans import common

    info = common.gbfs_information_rows(spark, f"{data_dir}/sf0.01").cache()
    full = info_versions(info).select(*HISTORY_COLUMNS)
    cut = sorted(r.last_updated for r in info.select("last_updated").distinct().collect())[len(info.select("last_updated").distinct().collect()) // 2]
    table = new_output_dir(spark, "history-test")
    info_versions(info.where(f"last_updated < {cut}")).write.parquet(table)
    history = spark.read.parquet(table)
    merged = merge_info_history(history, info.where(f"last_updated >= {cut}")).select(*HISTORY_COLUMNS)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
