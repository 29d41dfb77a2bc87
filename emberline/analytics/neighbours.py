"""Spatiotemporal neighbour search for finding likely duplicate incident reports."""

from datetime import timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.analytics.selections import select_primary_incidents, select_geolocated
from emberline.functions import geo
from emberline.functions.times import seconds_between, time_bucket
from emberline.operators.running import with_running_totals
from emberline.sources.scratch import materialize

# Two-level grid: fine cells (`patch`) nest in coarse cells (`cube`) three search radii wide.
_PATCHES_PER_RANGE, _PATCHES_PER_CUBE = 12, 36

# Relative tolerance so that rounding cannot drop a match. Borderline cases use the exact distance.
_MARGIN = 1e-3


def find_nearby_incidents(
    raw: DataFrame,
    radius_metres: float = 200.0,
    lookback: timedelta = timedelta(minutes=30),
    crowd_size: int = 32,
) -> DataFrame:
    """Return incidents that have earlier neighbours, with the neighbour count and the latest one.

    More than `crowd_size` calls at the same position, or in the same fine cell, within one time
    bucket form a dense cluster (`crowd`). Clusters entirely within the radius are counted with a
    running total. Only unclustered calls and members of clusters on the radius boundary are
    compared pairwise. Those comparisons are aggregated map-side, so pairs of calls are never
    materialized, shuffled or sorted.
    """
    lon, lat = F.col("lon"), F.col("lat")
    calls_df = materialize(
        select_geolocated(select_primary_incidents(raw, "alarmdttm")).select(
            F.struct("alarmdttm", "incidentnumber", lon, lat).alias("call"),
            F.array(*geo.earth_centred(lon, lat)).alias("point"),
            time_bucket(F.col("alarmdttm"), lookback).alias("slot"),
        )
    )
    members_df = materialize(
        _assign_dense_clusters(calls_df, radius_metres, crowd_size)
    )
    search_cells_df = _explode_search_cells(calls_df, radius_metres)
    candidate_clusters_df = (
        search_cells_df.join(
            materialize(_summarize_clusters(members_df)), ["cube", "member_slot"]
        )
        .filter("first_member < call")
        .filter(F.col("last_member.alarmdttm") >= F.col("call.alarmdttm") - lookback)
    )
    is_contained, may_overlap = _cluster_range_predicates(radius_metres)
    unclustered_pairs_df = search_cells_df.join(
        members_df.filter("crowd IS NULL").drop("point"), ["cube", "member_slot"]
    )
    boundary_pairs_df = candidate_clusters_df.filter(may_overlap & ~is_contained).join(
        members_df, "crowd"
    )
    matched_pairs_df = (
        unclustered_pairs_df.select("call", "member")
        .union(boundary_pairs_df.select("call", "member"))
        .filter("member < call")
        .filter(F.col("member.alarmdttm") >= F.col("call.alarmdttm") - lookback)
        .filter(_distance_metres_to("member") <= radius_metres)
        .select("call", F.lit(1).alias("neighbours"), "member")
    )
    seconds_apart = seconds_between(F.col("last.alarmdttm"), F.col("call.alarmdttm"))
    return (
        matched_pairs_df.union(
            _count_cluster_neighbours(
                candidate_clusters_df.filter(is_contained), members_df, lookback
            )
        )
        .groupBy("call")
        .agg(F.sum("neighbours").alias("neighbours"), F.max("member").alias("last"))
        .select(
            "call.incidentnumber",
            "neighbours",
            F.col("last.incidentnumber").alias("earlier_incident"),
            seconds_apart.alias("seconds_apart"),
            _distance_metres_to("last").alias("metres_apart"),
        )
    )


def _distance_metres_to(other: str) -> Column:
    return geo.metres_between(
        *map(F.col, ("call.lon", "call.lat", f"{other}.lon", f"{other}.lat"))
    )


def _xyz_components(name: str) -> list[Column]:
    return [F.col(name)[axis] for axis in range(3)]


def _fine_cell_index(coordinate: Column, radius_metres: float) -> Column:
    return F.floor(coordinate * _PATCHES_PER_RANGE / radius_metres)


def _coarse_cell_index(coordinate: Column, radius_metres: float) -> Column:
    return F.floor(_fine_cell_index(coordinate, radius_metres) / _PATCHES_PER_CUBE)


def _assign_dense_clusters(
    calls_df: DataFrame, radius_metres: float, crowd_size: int
) -> DataFrame:
    """Return each call as `member` with its coarse cell (`cube`) and cluster ID (`crowd`), if any."""
    members_df = calls_df.select(
        F.col("call").alias("member"),
        "point",
        F.col("slot").alias("member_slot"),
        F.struct("call.lon", "call.lat").alias("position"),
        F.array(
            *(
                _fine_cell_index(coord, radius_metres)
                for coord in _xyz_components("point")
            )
        ).alias("patch"),
        F.array(
            *(
                _coarse_cell_index(coord, radius_metres)
                for coord in _xyz_components("point")
            )
        ).alias("cube"),
        F.lit(None).cast("string").alias("crowd"),
    )
    for spatial_key in ("position", "patch"):
        clusters_df = materialize(
            members_df.filter("crowd IS NULL")
            .groupBy("member_slot", spatial_key)
            .agg(
                F.min("member.incidentnumber").alias("named"),
                F.count("*").alias("size"),
            )
            .filter(F.col("size") > crowd_size)
        )
        joined_df = members_df.join(clusters_df, ["member_slot", spatial_key], "left")
        members_df = joined_df.withColumn("crowd", F.coalesce("crowd", "named")).drop(
            "named", "size"
        )
    return members_df.drop("position", "patch")


def _explode_search_cells(calls_df: DataFrame, radius_metres: float) -> DataFrame:
    """Explode each call over the coarse cells in range, for its own and the previous time bucket."""
    padded_radius = radius_metres * (1 + _MARGIN)
    axes = ("x", "y", "z")
    for axis, coord in zip(axes, _xyz_components("point")):
        cell_indices = F.sequence(
            _coarse_cell_index(coord - padded_radius, radius_metres),
            _coarse_cell_index(coord + padded_radius, radius_metres),
        )
        calls_df = calls_df.withColumn(axis, F.explode(cell_indices))
    time_buckets = F.expr("explode(array(slot, slot - 1)) AS member_slot")
    return calls_df.select(
        "call", "point", "slot", F.array(*axes).alias("cube"), time_buckets
    )


def _summarize_clusters(members_df: DataFrame) -> DataFrame:
    """Return each cluster's size, first and last member, and bounding box."""
    position = F.struct("member.lon", "member.lat")
    return (
        members_df.filter("crowd IS NOT NULL")
        .groupBy("crowd", "cube", "member_slot")
        .agg(
            F.count("*").alias("size"),
            F.min("member").alias("first_member"),
            F.max("member").alias("last_member"),
            (F.min(position) == F.max(position)).alias("at_one_position"),
            F.array(*map(F.min, _xyz_components("point"))).alias("low"),
            F.array(*map(F.max, _xyz_components("point"))).alias("high"),
        )
    )


def _cluster_range_predicates(radius_metres: float) -> tuple[Column, Column]:
    """Return two predicates: the cluster is fully within a call's radius, and it may overlap it."""
    axis_bounds = list(
        zip(_xyz_components("point"), _xyz_components("low"), _xyz_components("high"))
    )
    min_distance_sq = reduce(
        add,
        (
            F.greatest(low - coord, coord - high, F.lit(0)) ** 2
            for coord, low, high in axis_bounds
        ),
    )
    max_distance_sq = reduce(
        add,
        (
            F.greatest(coord - low, high - coord) ** 2
            for coord, low, high in axis_bounds
        ),
    )
    exact_check = F.when(
        F.col("at_one_position"), _distance_metres_to("last_member") <= radius_metres
    )
    chord_sq = geo.chord(radius_metres) ** 2
    return (
        exact_check.otherwise(max_distance_sq <= chord_sq * (1 - _MARGIN)),
        exact_check.otherwise(min_distance_sq <= chord_sq * (1 + _MARGIN)),
    )


def _count_cluster_neighbours(
    contained_clusters_df: DataFrame, members_df: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return the lookback window's member count and last member per call and contained cluster.

    In the call's own time bucket, count the members that precede it. In the previous bucket,
    subtract the members older than the window from the cluster size.
    """
    is_same_bucket = F.col("slot") == F.col("member_slot")
    shifted_call = F.col("call").withField(
        "alarmdttm", F.col("call.alarmdttm") - lookback
    )
    window_start = shifted_call.withField("incidentnumber", F.lit(""))
    sort_key = F.when(is_same_bucket, F.col("call")).otherwise(window_start)
    probes_df = materialize(
        contained_clusters_df.select(
            "call",
            "crowd",
            "size",
            "last_member",
            is_same_bucket.alias("own"),
            sort_key.alias("place"),
        )
    )
    clustered_df = members_df.filter("crowd IS NOT NULL").selectExpr(
        "crowd", "member", "member AS place"
    )
    running_totals_df = with_running_totals(
        probes_df.unionByName(clustered_df, allowMissingColumns=True),
        ["crowd"],
        ["place", "member", "call"],
        {
            "before": (F.sum, F.expr("int(member IS NOT NULL)")),
            "last_before": (F.max, "member"),
        },
    )
    return running_totals_df.filter("call IS NOT NULL").selectExpr(
        "call", "if(own, before, size - before)", "if(own, last_before, last_member)"
    )
