"""Registry snapshots of searchable resources: flattening and merging into a resource table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wortwerk.functions.text import strip_bom

REGISTRY_TYPE = ("struct<resources:array<struct<id:string,endpointInstitution:struct<name:string>,"
                 "endpoint:struct<url:string>,landingPage:string,title:struct<de:string>>>>")

STATE_COLUMNS = ["institution", "endpoint", "landing_page", "name"]
REGISTRY_COLUMNS = ["resource_id", *STATE_COLUMNS, "first_seen", "last_seen", "snapshot_id"]
REGISTRY_SCHEMA = ("resource_id string, institution string, endpoint string, landing_page string, name string, "
                   "first_seen timestamp, last_seen timestamp, snapshot_id bigint")


def _sightings(snapshots: DataFrame) -> DataFrame:
    parsed = snapshots.select("snapshot_id", "fetched_at",
                              F.from_json(strip_bom(F.col("body")), REGISTRY_TYPE).alias("doc"))
    items = parsed.where(F.col("doc").isNotNull()).select(
        "snapshot_id", "fetched_at", F.posexplode("doc.resources").alias("pos", "r"))
    return items.where(F.col("r.id").isNotNull() & (F.col("r.id") != "")).select(
        "snapshot_id", "fetched_at", "pos", F.col("r.id").alias("resource_id"),
        F.col("r.endpointInstitution.name").alias("institution"), F.col("r.endpoint.url").alias("endpoint"),
        F.col("r.landingPage").alias("landing_page"), F.col("r.title.de").alias("name"))


def flatten_resources(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot and resource id; the last element with an id in a snapshot wins."""
    s = _sightings(snapshots)
    last = s.groupBy("snapshot_id", "resource_id").agg(
        F.max_by(F.struct(*STATE_COLUMNS), F.col("pos")).alias("st"))
    return last.select("snapshot_id", "resource_id", *[F.col(f"st.{c}").alias(c) for c in STATE_COLUMNS])


def snapshot_states(snapshots: DataFrame) -> DataFrame:
    """Per snapshot and id, the resource state with the snapshot's time and id, in registry columns."""
    flat = flatten_resources(snapshots).join(snapshots.select("snapshot_id", "fetched_at"), "snapshot_id")
    return flat.select("resource_id", *STATE_COLUMNS, F.col("fetched_at").alias("first_seen"),
                       F.col("fetched_at").alias("last_seen"), "snapshot_id")


def merge_registry(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge snapshot states into the resource table: latest state, first and last sighting per id.

    Both inputs have the registry columns. The latest state is chosen by
    (last_seen, snapshot_id), so merging a snapshot twice, or out of order,
    gives the same table.
    """
    rows = incoming if current is None else current.unionByName(incoming)
    order = F.struct("last_seen", "snapshot_id")
    merged = rows.groupBy("resource_id").agg(
        F.max_by(F.struct(*STATE_COLUMNS, "snapshot_id"), order).alias("st"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return merged.select("resource_id", *[F.col(f"st.{c}").alias(c) for c in STATE_COLUMNS],
                         "first_seen", "last_seen", F.col("st.snapshot_id").alias("snapshot_id"))


def build_registry(snapshots: DataFrame) -> DataFrame:
    """The resource table after merging every snapshot."""
    return merge_registry(None, snapshot_states(snapshots))
