"""Known answers for the feed decoders, on small made-up messages."""

import json

import pytest

from dockline.operators import decode as d
from dockline.schemas import RECORD_COLUMNS


def envelope(producer, payload):
    return json.dumps({"metadata": {"producer_id": producer, "size": 1, "message_id": "m", "ingestion_time": 1}, "payload": payload})


# Made-up GBFS status poll with two stations.
GBFS_STATUS = {
    "last_updated": 1524170881,
    "ttl": 10,
    "data": {"stations": [
        {"station_id": "72", "num_bikes_available": 1, "num_ebikes_available": 0, "num_docks_available": 33,
         "is_renting": 0, "is_returning": 1, "last_reported": 1524170000},
        {"station_id": "73", "num_bikes_available": 2, "num_ebikes_available": 1, "num_docks_available": 50,
         "is_renting": 1, "is_returning": 0, "last_reported": 1524170000},
    ]},
}
# Made-up CityBikes station elements.
SF_STATION = {"id": "a1", "name": "Koshland Park", "latitude": 37.77, "longitude": -122.43, "free_bikes": 1,
              "empty_slots": 26, "timestamp": "2018-08-29T13:58:57.031000Z",
              "extra": {"renting": 1, "returning": 1, "uid": "1"}}
MARSEILLE_STATION = {"id": "b1", "name": "Quai", "latitude": 43.3, "longitude": 5.4, "free_bikes": 8,
                     "empty_slots": 11, "timestamp": "2020-07-16T09:28:00.786000Z",
                     "extra": {"status": "OPEN", "uid": 2}}


def messages(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_gbfs_status_known_answer(spark):
    df = messages(spark, envelope("producer_station_status", GBFS_STATUS))
    rows = sorted(d.decode_messages(df, d.GBFS_STATUS_ROUTES, d.STATUS).collect(), key=lambda r: r.station_id)
    assert tuple(rows[0]) == (1, 33, False, True, 1524170881, "72")
    assert tuple(rows[1]) == (2, 50, True, False, 1524170881, "73")


def test_gbfs_status_ebikes_adds_ebikes(spark):
    df = messages(spark, envelope("anyone", GBFS_STATUS))
    rows = {r.station_id: r for r in d.decode_messages(df, d.GBFS_STATUS_ANY_PRODUCER, d.STATUS_EBIKES, lenient=True).collect()}
    assert rows["73"].bikes_available == 3 and rows["73"].docks_available == 50


def test_citybikes_status_and_records(spark):
    sf = envelope("producer_station-san_francisco", {"network": {"id": "n", "stations": [SF_STATION]}})
    status = d.decode_messages(messages(spark, sf), d.CITYBIKES_STATUS_ROUTES, d.STATUS).collect()
    assert tuple(status[0]) == (1, 26, True, True, 1535551137, "a1")
    info = d.decode_messages(messages(spark, sf), d.CITYBIKES_INFORMATION_ROUTES, d.INFORMATION).collect()
    assert tuple(info[0]) == ("a1", "Koshland Park", 37.77, -122.43, 1535551137)
    mars = envelope("producer_station-marseille", {"network": {"id": "m", "stations": [MARSEILLE_STATION]}})
    rec = d.decode_messages(messages(spark, mars), d.CITYBIKES_RECORD_ROUTES, d.RECORD).collect()
    assert tuple(rec[0])[:5] == (8, 11, True, True, 1594891680)


@pytest.mark.parametrize(
    "extra, expected",
    [({}, True), ({"renting": None}, False), ({"renting": 0}, False), ({"renting": 1}, True), ({"renting": 2}, False)],
)
def test_citybikes_record_flag_defaults(spark, extra, expected):
    station = dict(SF_STATION, extra=dict(extra, returning=1))
    value = envelope("x", {"network": {"stations": [station]}})
    row = d.decode_messages(messages(spark, value), d.CITYBIKES_RECORD_ROUTES, d.RECORD).first()
    assert row.is_renting is expected


def test_counts_truncate_and_text_is_null(spark):
    station = dict(SF_STATION, free_bikes=7.9, empty_slots="8")
    value = envelope("x", {"network": {"stations": [station]}})
    row = d.decode_messages(messages(spark, value), d.CITYBIKES_RECORD_ROUTES, d.RECORD).first()
    assert row.bikes_available == 7 and row.docks_available is None


def test_timestamp_offsets_and_bad_timestamp(spark):
    good = dict(SF_STATION, timestamp="2018-08-29T15:58:57+02:00")
    bad = dict(SF_STATION, timestamp="2018-08-29")
    v_good = envelope("x", {"network": {"stations": [good]}})
    v_bad = envelope("x", {"network": {"stations": [good, bad]}})
    rows = d.decode_messages(messages(spark, v_good, v_bad), d.CITYBIKES_RECORD_ROUTES, d.RECORD, "drop").collect()
    assert [r.last_updated for r in rows] == [1535551137]


def test_bad_messages_fail_by_default_and_drop_on_request(spark):
    # Made-up bad input: truncated JSON, an unknown producer, and an empty station list.
    values = ['{"metadata": {', envelope("intruder", GBFS_STATUS), envelope("producer_station_status", {"data": {"stations": []}})]
    df = messages(spark, *values)
    assert d.decode_messages(df, d.GBFS_STATUS_ROUTES, d.STATUS, "drop").count() == 0
    with pytest.raises(Exception, match="bad feed message"):
        d.decode_messages(df, d.GBFS_STATUS_ROUTES, d.STATUS).collect()


def test_empty_station_list_is_not_an_error(spark):
    df = messages(spark, envelope("producer_station_status", {"last_updated": 1, "data": {"stations": []}}))
    assert d.decode_messages(df, d.GBFS_STATUS_ROUTES, d.STATUS).count() == 0


def test_routing_by_producer(spark):
    sf = envelope("producer_station-san_francisco", {"network": {"stations": [SF_STATION]}})
    nyc = envelope("producer_station_status", GBFS_STATUS)
    marseille = envelope("producer_station-marseille", {"network": {"stations": [MARSEILLE_STATION]}})
    rows = d.decode_messages(messages(spark, sf, nyc, marseille), d.STATUS_ROUTER, d.STATUS, "drop").collect()
    assert sorted(r.station_id for r in rows) == ["72", "73", "a1"]


def test_flat_record_known_answer_and_mistyped_fields(spark):
    # Made-up flat records: station_id listed first, and one with a count sent as text.
    first = '{"station_id":"83","bikes_available":19,"docks_available":41,"is_renting":true,"is_returning":true,"last_updated":1536242527,"name":"A","latitude":40.1,"longitude":-73.9}'
    texty = '{"bikes_available":"5","docks_available":3,"is_renting":1,"station_id":"9"}'
    df = spark.createDataFrame([(first,), (texty,), (None,), ("{broken",)], "value string")
    rows = d.decode_flat_records(df).collect()
    assert tuple(rows[0]) == (19, 41, True, True, 1536242527, "83", "A", 40.1, -73.9)
    assert rows[1].bikes_available is None and rows[1].docks_available == 3 and rows[1].is_renting is None
    assert all(v is None for v in rows[2]) and all(v is None for v in rows[3])


def test_json_round_trip_is_identity(spark, data_dir):
    from dockline.plans.common import flat_record_rows

    records = flat_record_rows(spark, f"{data_dir}/odd")
    again = d.decode_flat_records(d.encode_flat_records(records))
    assert records.select(*RECORD_COLUMNS).exceptAll(again).count() == 0
    assert again.exceptAll(records.select(*RECORD_COLUMNS)).count() == 0


def test_decoders_stay_in_the_jvm(spark, data_dir, capsys):
    from dockline.plans import feeds

    df = feeds.route_status(spark, f"{data_dir}/sf0.001")
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert "Generate explode" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_null_as_zero_fills_counts_and_coordinates(spark):
    station = dict(SF_STATION, free_bikes=None, latitude=None)
    value = envelope("x", {"network": {"stations": [station]}})
    df = messages(spark, value)
    kept = d.decode_messages(df, d.CITYBIKES_RECORD_ROUTES, d.RECORD).first()
    filled = d.decode_messages(df, d.CITYBIKES_RECORD_ROUTES, d.RECORD, null_as_zero=True).first()
    assert kept.bikes_available is None and kept.latitude is None
    assert filled.bikes_available == 0 and filled.latitude == 0.0 and filled.docks_available == 26
