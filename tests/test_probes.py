"""Data-quality probes: the standard fault cases, edges, schema probes and the verdict."""

import pytest
from pyspark.sql import functions as F

from dockline.operators import probes as p

HEADER = "bikes_available,docks_available,is_renting,is_returning,last_updated,station_id,name,latitude,longitude"
T = 1594115085
NOW = 1594115095


def csv(*lines, header=HEADER):
    return "\n".join([header, *lines]) + "\n"


# Made-up mart lines for the tests: four stations updated at the same time.
VALID = [
    f"19,41,true,true,{T},83,Atlantic Ave & Fort Greene Pl,40.68382604,-73.97632328",
    f"5,10,true,true,{T},84,Park Pl,40.1,-73.2",
    f"7,3,true,true,{T},85,\"Main St, North\",40.2,-73.3",
    f"1,1,true,true,{T},86,\"The \"\"Hub\"\"\",40.3,-73.4",
]


def files(spark, *texts):
    rows = [(i + 1, i, "2026-05-04 06:00:00", f"/mart/{i}.csv", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "file_id BIGINT, batch_id BIGINT, written_at STRING, path STRING, csv_text STRING")
    return df.withColumn("written_at", F.col("written_at").cast("timestamp"))


def report(spark, text, now=NOW):
    rows = p.mart_probe_rows(files(spark, text), now).collect()
    return {r.probe: (r.value, r.failed, r.unit) for r in rows}


def test_valid_file_passes_with_age_ten(spark):
    out = report(spark, csv(*VALID))
    assert out[p.FRESHNESS] == (10, False, "Seconds")
    assert not any(failed for _, failed, _ in out.values())


def test_stale_file_fails_freshness(spark):
    assert report(spark, csv(*VALID), now=1594125095)[p.FRESHNESS] == (10010, True, "Seconds")


@pytest.mark.parametrize(
    "line, probe",
    [
        (f"5,10,true,true,{T},84,Park Pl,40.1,", p.NULL_LONGITUDE),
        (f"5,10,true,true,{T},84,Park Pl,,-73.2", p.NULL_LATITUDE),
        (f"5,10,true,true,{T},83,Park Pl,40.1,-73.2", p.DUPLICATED_IDS),
        (f"-2,10,true,true,{T},84,Park Pl,40.1,-73.2", p.NEGATIVE_COUNTS),
    ],
)
def test_single_fault_fails_its_probe(spark, line, probe):
    out = report(spark, csv(VALID[0], line, *VALID[2:]))
    assert out[probe][:2] == (1, True)
    assert [name for name, (_, failed, _) in out.items() if failed] == [probe]


def test_freshness_edges_and_empty_file(spark):
    assert report(spark, csv(*VALID), now=T + 600)[p.FRESHNESS][:2] == (600, False)
    assert report(spark, csv(*VALID), now=T + 601)[p.FRESHNESS][:2] == (601, True)
    empty = report(spark, csv())
    assert empty[p.FRESHNESS][:2] == (None, True)
    assert empty[p.MISTYPED_FIELDS][0] == 2 and empty[p.NULL_LATITUDE][0] == 0


def test_schema_probes_read_the_files_own_header(spark):
    swapped = HEADER.replace("latitude,longitude", "longitude,latitude")
    out = report(spark, csv(*VALID, header=swapped))
    assert out[p.MISNAMED_FIELDS][0] == 2 and out[p.MISTYPED_FIELDS][0] == 0
    texty = csv(VALID[0].replace("40.68382604", "40.7N"), *VALID[1:])
    assert report(spark, texty)[p.MISTYPED_FIELDS][0] == 1


def test_null_ids_never_count_as_duplicates(spark):
    out = report(spark, csv(f"1,1,true,true,{T},,a,1.0,1.0", f"1,1,true,true,{T},,b,1.0,1.0"))
    assert out[p.DUPLICATED_IDS][0] == 0


def test_fields_bind_by_position_with_quotes(spark):
    rows = p.mart_records(files(spark, csv(*VALID))).orderBy("line_no").collect()
    assert rows[2].name == "Main St, North" and rows[3].name == 'The "Hub"'
    assert rows[0].latitude == 40.68382604 and rows[0].line_no == 1


def test_verdict_lists_failures_in_report_order(spark):
    text = csv(f"-2,10,true,true,{T},99,Park Pl,,-73.2", *VALID)
    rows = p.verdicts(p.mart_probe_rows(files(spark, text), NOW + 1000), ["file_id"]).collect()
    assert rows[0].passed is False
    assert rows[0].failed_probes == [p.NULL_LATITUDE, p.NEGATIVE_COUNTS, p.FRESHNESS]


def test_record_probes_on_an_empty_table(spark):
    from dockline.schemas import STATION_RECORD

    out = {r.probe: (r.value, r.failed) for r in p.audit_records(spark.createDataFrame([], STATION_RECORD), NOW).collect()}
    assert out[p.FRESHNESS] == (None, True) and out[p.DUPLICATED_IDS] == (0, False)


def test_approximate_median_stays_in_its_rank_window(spark, data_dir):
    from dockline.plans import audit

    folder = f"{data_dir}/sf0.01"
    now = audit.audit_clock(spark, folder)
    approx = {r.file_id: r.value for r in audit.probe_freshness_approx(spark, folder, now).collect()}
    recs = p.mart_records(audit._files(spark, folder)).where("last_updated IS NOT NULL")
    for file_id, value in approx.items():
        times = sorted(r.last_updated for r in recs.where(F.col("file_id") == file_id).collect())
        if not times:
            assert value is None
            continue
        n = len(times)
        m = now - value
        ranks = [i + 1 for i, t in enumerate(times) if t == m]
        assert any(0.25 * n <= r <= 0.75 * n + 1 for r in ranks)


def test_audit_of_a_mart_folder_catches_swapped_headers(spark, tmp_path):
    from dockline.plans.audit import audit_mart_path

    good = tmp_path / "good"
    good.mkdir()
    (good / "part-0.csv").write_text(csv(*VALID))
    probes, verdict, metrics = audit_mart_path(spark, str(good), NOW)
    assert verdict.first().passed is True and metrics.count() == 7
    swapped = tmp_path / "swapped"
    swapped.mkdir()
    (swapped / "part-0.csv").write_text(csv(*VALID, header=HEADER.replace("latitude,longitude", "longitude,latitude")))
    _, verdict, _ = audit_mart_path(spark, str(swapped), NOW)
    assert verdict.first().failed_probes == [p.MISNAMED_FIELDS]


def test_conform_reorders_and_widens(spark):
    from dockline.operators.union import conform
    from dockline.schemas import RECORD_COLUMNS

    df = spark.createDataFrame([("1", 2, 3)], "station_id STRING, bikes_available INT, last_updated INT")
    out = conform(df)
    assert out.columns == RECORD_COLUMNS and dict(out.dtypes)["last_updated"] == "bigint"
