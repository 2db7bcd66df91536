"""Density-based clustering of geographic locations."""

from pyspark.sql import DataFrame

from streetflux.functions import sql
from streetflux.functions.geodesy import AXES, to_ecef, is_valid_position
from streetflux.operators.blocks import Blocks
from streetflux.operators.dbscan import DbscanSetting, dbscan, with_cluster_roles
from streetflux.operators.frames import aggregate
from streetflux.session import materialize

HOTSPOT_RADIUS_KM = 0.5
HOTSPOT_READINGS = 10


def find_hotspots(
    readings: DataFrame,
    radius_km: float = HOTSPOT_RADIUS_KM,
    min_readings: int = HOTSPOT_READINGS,
) -> DataFrame:
    """Cluster the distinct positions in ``readings`` into hotspots with DBSCAN, weighted by reading count."""
    valid_readings = readings.filter(is_valid_position("lat", "lon"))
    sites = materialize(
        aggregate(
            valid_readings, ["lat", "lon"], site_id="min(row_id)", readings="count(*)"
        )
    )
    points = sites.selectExpr(
        "site_id AS point_id",
        "double(readings) AS weight",
        f"{sql.array(to_ecef('lat', 'lon').values())} AS vector",
    )
    blocks = Blocks.pack(points, sites.count(), dimensions=len(AXES))
    clustered = with_cluster_roles(
        dbscan(blocks, [DbscanSetting(radius_km, min_readings)])
    )
    roles = clustered.selectExpr("point_id AS site_id", "role", "label AS hotspot_id")
    return sites.join(roles, "site_id")
