"""Incrementally update level-of-service grades, road snapshots and incident alerts as API replies arrive.

Each micro-batch is decoded once and appended to a ledger. The affected results are then recomputed from the ledger
with the batch operators, so streaming and batch results match and executors hold no unbounded state.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from streetflux.concurrency import run_concurrently
from streetflux.functions import sql
from streetflux.operators.frames import (
    aggregate,
    cached,
    deduplicate_by_max,
    lookup_join,
    repartition_small_input,
)
from streetflux.operators.incidents import (
    INCIDENT_RADIUS_KM,
    IncidentReach,
    current_incidents,
    listed_incidents,
)
from streetflux.operators.roads import POINT_SPACING_KM, sample_points
from streetflux.operators.segments import (
    GRADES_SCHEMA,
    ROAD_RUN_KEY,
    SNAPSHOT_SCHEMA,
    RoadNetwork,
    grade_roads,
)
from streetflux.plans import inputs
from streetflux.session import materialize
from streetflux.sources.ledger import Ledger
from streetflux.sources.output import OutputDirectory
from streetflux.sources.replies import (
    FLOW,
    INCIDENT,
    POINT_SERVICES,
    ServiceSpec,
    decode,
    filter_usable_replies,
)
from streetflux.sources.stored_table import DEFAULT_BUCKETS, Rule, StoredTable, by_hash
from streetflux.sources.tables import read_table, stream_table
from streetflux.streaming.runner import for_each_batch

_ALERT_KEY = ["incident_id", "road_id"]
_ALERT_SCHEMA = """incident_id STRING, road_id BIGINT,
    first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, run_count BIGINT"""


def _filter_by_keys(keys: DataFrame | None, evidence: DataFrame) -> DataFrame:
    """Return the rows of ``evidence`` that match ``keys``, or all rows if ``keys`` is None."""
    return (
        evidence
        if keys is None
        else lookup_join(evidence, keys, keys.columns, "left_semi")
    )


def _upsert_affected_keys(
    table: StoredTable,
    news: DataFrame,
    ledger_key: Sequence[str],
    find_affected_keys: Callable[[DataFrame, DataFrame], DataFrame],
    rebuild: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> None:
    """Append the new rows in ``news`` to the ledger, then recompute the affected keys in ``table``.

    Rows for the keys from ``find_affected_keys(news, evidence)`` are replaced with ``rebuild(keys, evidence)``.
    ``evidence`` holds every ledger row that shares a ``ledger_key`` with ``news``, and may include a few others.
    """
    ledger = Ledger(
        table.spark, f"{table.path}_evidence", ledger_key, table.partitioning
    )
    with cached(news):
        scan_scope = ledger.reach_of(news)
        if ledger.partitions() & scan_scope.partitions:
            ledger.append(news)
            evidence = ledger.read(news.schema, scan_scope)
            keys = find_affected_keys(news, evidence).distinct()
            table.replace_keys(keys, rebuild(keys, evidence))
        elif scan_scope.partitions:
            # These partitions have no earlier data, so the new rows are the full input and no keys need replacing.
            write_initial_rows = partial(
                table.replace_keys,
                news.select(*table.rule.key).limit(0),
                rebuild(None, news),
            )
            run_concurrently(
                table.spark, partial(ledger.append, news), write_initial_rows
            )


def stream_level_of_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Grade roads from streaming speed replies, updating or deleting a grade when a retry arrives."""
    output = OutputDirectory(spark, output_dir)
    table = StoredTable(spark, output.path("grades"), GRADES_SCHEMA, Rule(ROAD_RUN_KEY))

    def process_batch(replies: DataFrame) -> None:
        _upsert_affected_keys(
            table,
            filter_usable_replies(decode(replies, FLOW)).drop("jam_factor", "frc"),
            ROAD_RUN_KEY,
            lambda news, _: news.select(*ROAD_RUN_KEY),
            lambda keys, evidence: grade_roads(
                deduplicate_by_max(
                    _filter_by_keys(keys, evidence), FLOW.request, ["reply_id"]
                )
            ),
        )

    reply_stream = repartition_small_input(
        stream_table(spark, data_dir, FLOW.table, files_per_batch), "reply_id"
    )
    for_each_batch(reply_stream, output, "grades", process_batch)
    return table.read()


def _from(service: ServiceSpec, evidence: DataFrame) -> DataFrame:
    return evidence.filter(f"service = {sql.text(service.name)}").select(
        *service.request, "reply_id", *service.values
    )


def _find_affected_roads(news: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return the keys of roads with a new reply, plus all roads in runs with a new incident report."""
    incident_runs = _from(INCIDENT, news).select("snapshot_ts").distinct()
    polled_roads = _from(FLOW, evidence).select(*ROAD_RUN_KEY)
    return (
        news.filter("road_id IS NOT NULL")
        .select(*ROAD_RUN_KEY)
        .unionByName(_filter_by_keys(incident_runs, polled_roads))
    )


def _rebuild_records(
    network: RoadNetwork, keys: DataFrame | None, evidence: DataFrame
) -> DataFrame:
    latest_replies = (
        deduplicate_by_max(
            _filter_by_keys(keys, _from(service, evidence)),
            service.request,
            ["reply_id"],
        )
        for service in POINT_SERVICES
    )
    runs = None if keys is None else keys.select("snapshot_ts").distinct()
    return network.snapshot(
        network.observations(
            *latest_replies,
            listed_incidents(_filter_by_keys(runs, _from(INCIDENT, evidence))),
        )
    )


def stream_segment_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    spacing_km: float = POINT_SPACING_KM,
    incident_radius_km: float = INCIDENT_RADIUS_KM,
) -> DataFrame:
    """Build full road records from speed, name, attribute and incident replies, regardless of arrival order."""
    output = OutputDirectory(spark, output_dir)
    table = StoredTable(
        spark, output.path("live_snapshot"), SNAPSHOT_SCHEMA, Rule(ROAD_RUN_KEY)
    )
    roads = read_table(spark, data_dir, "roads")
    network = RoadNetwork.build(
        roads, inputs.load_ways(spark, data_dir), spacing_km, incident_radius_km
    )
    streams = [
        filter_usable_replies(
            decode(
                stream_table(spark, data_dir, service.table, files_per_batch), service
            )
        ).selectExpr(f"{sql.text(service.name)} AS service", "*")
        for service in (*POINT_SERVICES, INCIDENT)
    ]
    for_each_batch(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams),
        output,
        "live_snapshot",
        lambda news: _upsert_affected_keys(
            table,
            news,
            ["snapshot_ts"],
            _find_affected_roads,
            partial(_rebuild_records, network),
        ),
    )
    return table.read()


def _rebuild_alerts(keys: DataFrame | None, sightings: DataFrame) -> DataFrame:
    return aggregate(
        _filter_by_keys(keys, sightings).distinct(),
        _ALERT_KEY,
        first_seen="min(snapshot_ts)",
        last_seen="max(snapshot_ts)",
        run_count="count(*)",
    )


def stream_incident_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
    spacing_km: float = POINT_SPACING_KM,
    incident_radius_km: float = INCIDENT_RADIUS_KM,
) -> DataFrame:
    """Maintain one alert per current incident and nearby road, with first and last seen times and a run count."""
    output = OutputDirectory(spark, output_dir)
    partitioning = by_hash(*_ALERT_KEY, buckets=buckets)
    table = StoredTable(
        spark, output.path("alerts"), _ALERT_SCHEMA, Rule(_ALERT_KEY), partitioning
    )
    points = materialize(
        sample_points(read_table(spark, data_dir, "roads"), spacing_km)
    )
    incident_matcher = IncidentReach(points, incident_radius_km)

    def process_batch(replies: DataFrame) -> None:
        incidents = current_incidents(
            listed_incidents(filter_usable_replies(decode(replies, INCIDENT)))
        )
        sightings = materialize(incident_matcher.sightings(incidents))
        _upsert_affected_keys(
            table,
            sightings,
            _ALERT_KEY,
            lambda news, _: news.select(*_ALERT_KEY),
            _rebuild_alerts,
        )

    reply_stream = repartition_small_input(
        stream_table(spark, data_dir, INCIDENT.table, files_per_batch), "reply_id"
    )
    for_each_batch(reply_stream, output, "alerts", process_batch)
    return table.read()
