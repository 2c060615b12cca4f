"""Decoders for feed messages: GBFS status and information, CityBikes v2, flat records.

A feed message is an envelope ``{"metadata": {...}, "payload": BODY}`` holding one poll of
a whole network. Decoding parses the envelope once with an explicit, pruned schema and
unnests the station array, so a message costs one JSON parse and the plan has no Python.

Every decoder classifies each message first. A message is *bad* for the first reason that
applies, in this order: ``null_value``, ``invalid_json``, ``unknown_producer``,
``no_stations``, ``station_without_id``, ``bad_timestamp``, ``missing_extra`` and, for the
strict CityBikes status decoder, ``missing_flag``. With ``on_error="fail"`` (the default) a
bad message stops the query with its reason; with ``on_error="drop"`` it yields no rows.
The same reasons feed the quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dockline.functions.jsonvalues import count_to_int, flag_equals_one, json_text, parse_json
from dockline.functions.timeparse import iso_instant_seconds
from dockline.schemas import (
    GBFS_INFORMATION_PRODUCER,
    GBFS_STATUS_PRODUCER,
    INFORMATION_COLUMNS,
    RECORD_COLUMNS,
    SAN_FRANCISCO_PRODUCER,
    STATION_RECORD,
    STATUS_COLUMNS,
)

# Station elements, reduced to the fields the decoders read. Counts and flags are read
# as DOUBLE so that text, null and absent values all become NULL.
GBFS_STATUS_ELEMENT = (
    "station_id: STRING, num_bikes_available: DOUBLE, num_ebikes_available: DOUBLE, "
    "num_docks_available: DOUBLE, is_renting: DOUBLE, is_returning: DOUBLE"
)
GBFS_INFORMATION_ELEMENT = "station_id: STRING, name: STRING, lat: DOUBLE, lon: DOUBLE"
# ``extra`` is a map so that an absent flag can be told from an explicit null, and its values
# keep their JSON type so that the number 1 can be told from the text "1".
CITYBIKES_ELEMENT = (
    "id: STRING, name: STRING, latitude: DOUBLE, longitude: DOUBLE, free_bikes: DOUBLE, "
    "empty_slots: DOUBLE, timestamp: STRING, extra: MAP<STRING, VARIANT>"
)

ON_ERROR_MODES = ("fail", "drop")

# Outputs a decoder can produce.
STATUS = "status"
STATUS_EBIKES = "status_ebikes"
INFORMATION = "information"
RECORD = "record"


def envelope_schema(gbfs_element: str | None = None, citybikes_element: str | None = None) -> str:
    """The envelope schema holding only the payload fields of the given element layouts."""
    payload = []
    if gbfs_element:
        payload.append("last_updated: BIGINT")
        payload.append(f"data: STRUCT<stations: ARRAY<STRUCT<{gbfs_element}>>>")
    if citybikes_element:
        payload.append(f"network: STRUCT<stations: ARRAY<STRUCT<{citybikes_element}>>>")
    return (
        "metadata STRUCT<producer_id: STRING>, "
        f"payload STRUCT<{', '.join(payload) or 'last_updated: BIGINT'}>"
    )


@dataclass(frozen=True)
class Dialect:
    """How one feed dialect lays out its stations and what makes a station unusable."""

    name: str
    stations_field: str  # path of the station array inside ``payload``
    element: str  # element layout for the parse schema
    strict_flags: bool = False  # CityBikes status: both flag keys are required

    def station_array(self, parsed: Column) -> Column:
        col = parsed.getField("payload")
        for part in self.stations_field.split("."):
            col = col.getField(part)
        return col

    def station_reasons(self, stations: Column) -> list[tuple[str, Column]]:
        """Per-message reasons, in priority order, that come from the station elements."""
        if self.name == "gbfs":
            return [("station_without_id", F.exists(stations, lambda s: s["station_id"].isNull()))]
        reasons = [
            ("station_without_id", F.exists(stations, lambda s: s["id"].isNull())),
            (
                "bad_timestamp",
                F.exists(stations, lambda s: iso_instant_seconds(s["timestamp"]).isNull()),
            ),
            ("missing_extra", F.exists(stations, lambda s: s["extra"].isNull())),
        ]
        if self.strict_flags:
            reasons.append(
                (
                    "missing_flag",
                    F.exists(
                        stations,
                        lambda s: ~(
                            F.map_contains_key(s["extra"], "renting")
                            & F.map_contains_key(s["extra"], "returning")
                        ),
                    ),
                )
            )
        return reasons


GBFS = Dialect("gbfs", "data.stations", GBFS_STATUS_ELEMENT)
GBFS_INFO = Dialect("gbfs", "data.stations", GBFS_INFORMATION_ELEMENT)
CITYBIKES = Dialect("citybikes", "network.stations", CITYBIKES_ELEMENT)
CITYBIKES_STRICT = Dialect("citybikes", "network.stations", CITYBIKES_ELEMENT, strict_flags=True)


@dataclass(frozen=True)
class Route:
    """Messages of ``producer_id`` (any producer when None) decode with ``dialect``."""

    producer_id: str | None
    dialect: Dialect


def _parse(value: Column, routes: list[Route]) -> Column:
    gbfs = next((r.dialect.element for r in routes if r.dialect.name == "gbfs"), None)
    citybikes = next((r.dialect.element for r in routes if r.dialect.name == "citybikes"), None)
    return parse_json(value, envelope_schema(gbfs, citybikes))


def _feed_time(parsed: Column, routes: list[Route]) -> Column:
    """The GBFS feed-level time; CityBikes stations carry their own times instead."""
    if any(r.dialect.name == "gbfs" for r in routes):
        return parsed.getField("payload").getField("last_updated")
    return F.lit(None).cast("long")


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def classify(
    value: Column, routes: list[Route], parsed: Column | None = None
) -> tuple[Column, Column, Column]:
    """Return ``(reason, parsed, route_index)`` columns for the messages in ``value``.

    ``reason`` is NULL for a good message; ``route_index`` says which route it took.
    ``parsed`` may be an already parsed envelope column (see ``parse_envelopes``).
    """
    parsed = _parse(value, routes) if parsed is None else parsed
    producer = parsed.getField("metadata").getField("producer_id")
    readable = parsed.getField("metadata").isNotNull() & parsed.getField("payload").isNotNull()

    route_index = None
    for i, route in enumerate(routes):
        match = F.lit(True) if route.producer_id is None else producer == F.lit(route.producer_id)
        route_index = (
            F.when(match, F.lit(i)) if route_index is None else route_index.when(match, F.lit(i))
        )

    station_reason = None
    for i, route in enumerate(routes):
        stations = route.dialect.station_array(parsed)
        route_checks = [("no_stations", stations.isNull())] + route.dialect.station_reasons(stations)
        reason_i = _first_reason(route_checks)
        station_reason = (
            F.when(route_index == i, reason_i)
            if station_reason is None
            else station_reason.when(route_index == i, reason_i)
        )
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~readable, F.lit("invalid_json"))
        .when(route_index.isNull(), F.lit("unknown_producer"))
        .otherwise(station_reason)
    )
    return reason, parsed, route_index


def _rows(route: Route, output: str, parsed: Column, feed_time: Column) -> Column:
    """The route's station array turned into an array of output structs.

    ``feed_time`` must be a plain column: it is read inside the per-station lambda.
    """
    dialect = route.dialect
    stations = dialect.station_array(parsed)
    if dialect.name == "gbfs":
        if output in (STATUS, STATUS_EBIKES):

            def status(s: Column) -> Column:
                bikes = count_to_int(s["num_bikes_available"])
                if output == STATUS_EBIKES:
                    bikes = F.try_add(bikes, count_to_int(s["num_ebikes_available"]))
                    renting = flag_equals_one(s["is_renting"])
                    returning = flag_equals_one(s["is_returning"])
                else:
                    renting = F.coalesce(flag_equals_one(s["is_renting"]), F.lit(False))
                    returning = F.coalesce(flag_equals_one(s["is_returning"]), F.lit(False))
                return F.struct(
                    bikes.alias("bikes_available"),
                    count_to_int(s["num_docks_available"]).alias("docks_available"),
                    renting.alias("is_renting"),
                    returning.alias("is_returning"),
                    feed_time.alias("last_updated"),
                    s["station_id"].alias("station_id"),
                )

            return F.transform(stations, status)
        if output == INFORMATION:
            return F.transform(
                stations,
                lambda s: F.struct(
                    s["station_id"].alias("station_id"),
                    s["name"].alias("name"),
                    s["lat"].alias("latitude"),
                    s["lon"].alias("longitude"),
                    feed_time.alias("last_updated"),
                ),
            )
        raise ValueError(f"GBFS feeds carry no {output} rows")

    def flag(s: Column, key: str) -> Column:
        sent = s["extra"][key]
        number = ~F.schema_of_variant(sent).isin("STRING", "BOOLEAN")
        value = number & flag_equals_one(F.try_variant_get(sent, "$", "double"))
        if dialect.strict_flags:
            return F.coalesce(value, F.lit(False))
        return F.when(~F.map_contains_key(s["extra"], key), F.lit(True)).otherwise(
            F.coalesce(value, F.lit(False))
        )

    if output == STATUS:
        return F.transform(
            stations,
            lambda s: F.struct(
                count_to_int(s["free_bikes"]).alias("bikes_available"),
                count_to_int(s["empty_slots"]).alias("docks_available"),
                flag(s, "renting").alias("is_renting"),
                flag(s, "returning").alias("is_returning"),
                iso_instant_seconds(s["timestamp"]).alias("last_updated"),
                s["id"].alias("station_id"),
            ),
        )
    if output == INFORMATION:
        return F.transform(
            stations,
            lambda s: F.struct(
                s["id"].alias("station_id"),
                s["name"].alias("name"),
                s["latitude"].alias("latitude"),
                s["longitude"].alias("longitude"),
                iso_instant_seconds(s["timestamp"]).alias("last_updated"),
            ),
        )
    if output == RECORD:
        return F.transform(
            stations,
            lambda s: F.struct(
                count_to_int(s["free_bikes"]).alias("bikes_available"),
                count_to_int(s["empty_slots"]).alias("docks_available"),
                flag(s, "renting").alias("is_renting"),
                flag(s, "returning").alias("is_returning"),
                iso_instant_seconds(s["timestamp"]).alias("last_updated"),
                s["id"].alias("station_id"),
                s["name"].alias("name"),
                s["latitude"].alias("latitude"),
                s["longitude"].alias("longitude"),
            ),
        )
    raise ValueError(f"unknown output {output}")


_OUTPUT_COLUMNS = {
    STATUS: STATUS_COLUMNS,
    STATUS_EBIKES: ["station_id"] + [c for c in STATUS_COLUMNS if c != "station_id"],
    INFORMATION: INFORMATION_COLUMNS,
    RECORD: RECORD_COLUMNS,
}


# Columns that ``null_as_zero`` fills, with their types.
_ZERO_FILLED = {"bikes_available": "int", "docks_available": "int", "latitude": "double", "longitude": "double"}


def decode_messages(
    messages: DataFrame,
    routes: list[Route],
    output: str,
    on_error: str = "fail",
    value_col: str = "value",
    keep: list[str] | None = None,
    lenient: bool = False,
    null_as_zero: bool = False,
) -> DataFrame:
    """Decode envelope messages into one row per station element.

    ``routes`` maps producer ids to dialects; a message of any other producer is bad.
    ``keep`` names input columns carried onto every output row (a topic, an offset).
    ``lenient`` skips bad messages silently instead of applying ``on_error``.
    ``null_as_zero`` turns NULL counts and coordinates into 0, for consumers that
    cannot take NULLs; by default they stay NULL so the quality probes can see them.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}")
    keep = keep or []
    # Parse once into its own column. The optimizer does not merge a projection that
    # would repeat an expensive expression, so every later reference reads this column
    # instead of parsing the message again.
    staged = messages.select(*keep, F.col(value_col).alias("_value"), _parse(F.col(value_col), routes).alias("_p"))
    parsed = F.col("_p")
    reason, _, route_index = classify(F.col("_value"), routes, parsed)
    if lenient:
        # Permissive decoding: only a missing station array (NULL or unreadable value
        # included) skips a message; stations without an id still give rows.
        present = F.lit(False)
        for i, route in enumerate(routes):
            present = present | ((route_index == i) & route.dialect.station_array(parsed).isNotNull())
        reason = F.when(~present, F.lit("no_stations"))
    staged = staged.select(
        *keep,
        "_p",
        reason.alias("_reason"),
        route_index.alias("_route"),
        _feed_time(parsed, routes).alias("_feed_time"),
    )
    rows = None
    for i, route in enumerate(routes):
        arr = _rows(route, output, F.col("_p"), F.col("_feed_time"))
        rows = F.when(F.col("_route") == i, arr) if rows is None else rows.when(F.col("_route") == i, arr)
    # The verdict goes inside the exploded expression rather than into a filter: a filter
    # would be pushed below the parse and parse every message a second time.
    good = F.col("_reason").isNull()
    if on_error == "fail" and not lenient:
        rows = F.when(good, rows).otherwise(
            F.raise_error(F.concat(F.lit("bad feed message: "), F.col("_reason")))
        )
    else:
        rows = F.when(good, rows)
    exploded = staged.select(*keep, F.explode(rows).alias("_r"))
    columns = [F.col("_r")[c].alias(c) for c in _OUTPUT_COLUMNS[output]]
    if null_as_zero:
        columns = [
            F.coalesce(F.col("_r")[c], F.lit(0).cast(_ZERO_FILLED[c])).alias(c) if c in _ZERO_FILLED else col
            for c, col in zip(_OUTPUT_COLUMNS[output], columns)
        ]
    return exploded.select(*keep, *columns)


def parse_envelopes(value: Column, routes: list[Route]) -> Column:
    """The envelope parse the decoders of ``routes`` read, as one struct column."""
    return _parse(value, routes)


def quarantine_reason(value: Column, routes: list[Route], parsed: Column | None = None) -> Column:
    """The first reason a message is bad under ``routes``, NULL for a good message."""
    reason, _, _ = classify(value, routes, parsed)
    return reason


# Routes of the single-dialect decoders and of the two routers.
GBFS_STATUS_ROUTES = [Route(GBFS_STATUS_PRODUCER, GBFS)]
GBFS_STATUS_ANY_PRODUCER = [Route(None, GBFS)]
GBFS_INFORMATION_ROUTES = [Route(GBFS_INFORMATION_PRODUCER, GBFS_INFO)]
CITYBIKES_STATUS_ROUTES = [Route(SAN_FRANCISCO_PRODUCER, CITYBIKES_STRICT)]
CITYBIKES_INFORMATION_ROUTES = [Route(SAN_FRANCISCO_PRODUCER, CITYBIKES_STRICT)]
CITYBIKES_RECORD_ROUTES = [Route(None, CITYBIKES)]
STATUS_ROUTER = [Route(GBFS_STATUS_PRODUCER, GBFS), Route(SAN_FRANCISCO_PRODUCER, CITYBIKES_STRICT)]
INFORMATION_ROUTER = [
    Route(GBFS_INFORMATION_PRODUCER, GBFS_INFO),
    Route(SAN_FRANCISCO_PRODUCER, CITYBIKES_STRICT),
]


def decode_flat_records(records: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Flat JSON station records, one per message, fields bound by name in any key order.

    Exactly one row per input row: a field that is absent, null or of the wrong JSON type
    is NULL while the others survive; a NULL or unreadable value gives nine NULLs.
    """
    keep = keep or []
    # The parse feeds a one-row generator, so filters on decoded fields stay above it and
    # never re-parse the message.
    value = F.col(value_col)
    # A parser asked for text would turn numbers into it, so text fields are read with their type.
    texts = [f.name for f in STATION_RECORD if isinstance(f.dataType, StringType)]
    schema = ", ".join(f"{f.name}: {'VARIANT' if f.name in texts else f.dataType.simpleString()}" for f in STATION_RECORD)
    typed = lambda r: F.struct(*[(json_text(r[c]) if c in texts else r[c]).alias(c) for c in RECORD_COLUMNS])
    parsed = F.explode(F.transform(F.array(parse_json(value, schema)), typed))
    staged = records.select(*keep, parsed.alias("_r"))
    return staged.select(*keep, *[F.col("_r")[c].alias(c) for c in RECORD_COLUMNS])


def encode_flat_records(records: DataFrame) -> DataFrame:
    """Station records as JSON objects in canonical field order; NULL fields are left out."""
    return records.select(F.to_json(F.struct(*RECORD_COLUMNS)).alias("value"))
