"""Malformed CSV lines and JSON messages; all inputs are made up for the tests."""

from pyspark.sql import functions as F
from dockline.functions.jsonvalues import parse_json
from dockline.operators.decode import CITYBIKES_RECORD_ROUTES, RECORD, decode_flat_records, decode_messages
from dockline.operators.probes import mart_records
from dockline.plans.stations import info_versions, merge_info_history

HEADER = "bikes_available,docks_available,is_renting,is_returning,last_updated,station_id,name,latitude,longitude"


def test_mart_lines_with_an_empty_first_field_or_too_few(spark):
    text = f"{HEADER}\n,5,true,true,1,83,A,1.0,2.0\n7,8"
    rows = mart_records(spark.createDataFrame([(1, text)], "file_id long, csv_text string")).orderBy("line_no").collect()
    assert (rows[0].bikes_available, rows[0].docks_available, rows[0].longitude) == (None, 5, 2.0)
    assert (rows[1].bikes_available, rows[1].docks_available, rows[1].station_id) == (7, 8, None)


def test_only_whole_valid_json_is_read(spark):
    values = ['{"a": 1}', ' {"a": 1} ', '{"a": 1} xyz', '{"a": 1}{"a": 1}', '{"a": 1},{"a": 1}', "{'a': 1}", '{"a": 1', "", None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    found = [r.p and r.p.a for r in rows.select("i", parse_json(F.col("v"), "a int").alias("p")).orderBy("i").collect()]
    assert found == [1, 1] + [None] * 7


def test_numbers_in_text_fields_of_flat_records_are_null(spark):
    rows = spark.createDataFrame([('{"station_id": 83, "name": "Invented Corner", "bikes_available": 2}',), ('{"station_id" : "83", "name": 5}',)], "value string")
    found = decode_flat_records(rows).select("station_id", "name", "bikes_available").collect()
    assert [tuple(r) for r in found] == [(None, "Invented Corner", 2), ("83", None, None)]


def test_late_information_rebuilds_its_station(spark):
    row = lambda at, name: ("1", at, name, 1.0, 2.0)
    schema = "station_id string, last_updated long, name string, latitude double, longitude double"
    old = spark.createDataFrame([row(10, "A"), row(20, "A"), row(30, "A")], schema)
    late = spark.createDataFrame([row(15, "B")], schema)
    full = info_versions(old.unionByName(late)).orderBy("valid_from").collect()
    assert merge_info_history(info_versions(old), late, old.unionByName(late)).orderBy("valid_from").collect() == full
    assert [(r.name, r.valid_from) for r in full] == [("A", 10), ("B", 15), ("A", 20)]


def test_only_the_number_one_sets_a_citybikes_flag(spark):
    flags = {"1": True, "1.0": True, '"1"': False, "true": False, "0": False, "null": False, "[1]": False, "2": False}
    stations = [
        f'{{"id": "s{i}", "timestamp": "2024-01-01T00:00:00Z", "extra": {{"renting": {flag}, "status": "OPEN"}}}}' for i, flag in enumerate(flags)
    ]
    message = f'{{"metadata": {{"producer_id": "p"}}, "payload": {{"network": {{"stations": [{", ".join(stations)}]}}}}}}'
    rows = decode_messages(spark.createDataFrame([(message,)], "value string"), CITYBIKES_RECORD_ROUTES, RECORD).orderBy("station_id").collect()
    assert [(r.is_renting, r.is_returning) for r in rows] == [(v, True) for v in flags.values()]
