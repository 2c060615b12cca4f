"""Record layouts shared by the decoders, the marts and the probes.

Column order is fixed for every station table: marts are written and read back by
position, so the canonical order below never changes.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The nine station-record columns, in canonical order.
RECORD_COLUMNS = [
    "bikes_available",
    "docks_available",
    "is_renting",
    "is_returning",
    "last_updated",
    "station_id",
    "name",
    "latitude",
    "longitude",
]

STATION_RECORD = StructType(
    [
        StructField("bikes_available", IntegerType()),
        StructField("docks_available", IntegerType()),
        StructField("is_renting", BooleanType()),
        StructField("is_returning", BooleanType()),
        StructField("last_updated", LongType()),
        StructField("station_id", StringType()),
        StructField("name", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)

# Station status: the first six record columns.
STATUS_COLUMNS = RECORD_COLUMNS[:6]

# Station information: identity, name, position and publication time.
INFORMATION_COLUMNS = ["station_id", "name", "latitude", "longitude", "last_updated"]

# Status enriched with the information row it was paired with.
ENRICHED_PAIR_COLUMNS = STATUS_COLUMNS + ["info_last_updated", "name", "latitude", "longitude"]

# Record columns with station_id moved first, the layout of keyed snapshots.
KEYED_RECORD_COLUMNS = ["station_id"] + [c for c in RECORD_COLUMNS if c != "station_id"]

# Topics of the feeds the station jobs read by default.
GBFS_STATUS_TOPIC = "station_status"
GBFS_INFORMATION_TOPIC = "station_information"
CITYBIKES_TOPICS = ("station_data_sf", "station_data_marseille")
FLAT_RECORD_FEED = "station_data_nyc"

# Producer ids stamped on the envelopes of the core feeds.
GBFS_STATUS_PRODUCER = "producer_station_status"
GBFS_INFORMATION_PRODUCER = "producer_station_information"
SAN_FRANCISCO_PRODUCER = "producer_station-san_francisco"
MARSEILLE_PRODUCER = "producer_station-marseille"
