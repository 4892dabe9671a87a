"""Evaluate inactivity across groups of accounts linked by shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from logweir.functions.fields import UNKNOWN_USER, string
from logweir.operators.components import Save, connected_components
from logweir.operators.inactivity import is_idle, last_activity_of
from logweir.operators.lookup import skew_aware_join
from logweir.operators.records import with_activity


def linked_inactivity(
    logs: DataFrame, idle_seconds: int, now: int, save: Save
) -> DataFrame:
    """Return each known user with their group's key, size, last activity and inactivity flag.

    Two users are linked if they used the same non-empty ``device`` string. The group key is the
    group's minimum user key.
    """
    known_user_activity = with_activity(logs, device=string("device")).filter(
        f"user_key NOT IN ('{UNKNOWN_USER}', 'null', '')"
    )
    user_devices = save(
        known_user_activity.groupBy("user_key", "device").agg(last_activity_of()),
        "device_uses",
    )

    # Link each user to the device's minimum user key: one edge per row instead of all user pairs.
    valid_user_devices = user_devices.filter("device != ''")
    device_min_users = valid_user_devices.groupBy("device").agg(
        F.min("user_key").alias("b")
    )
    edges = (
        skew_aware_join(valid_user_devices, device_min_users, "device")
        .selectExpr("user_key AS a", "b")
        .filter("a != b")
    )
    component_labels = connected_components(edges, save).withColumnRenamed(
        "node", "user_key"
    )

    members = (
        user_devices.groupBy("user_key")
        .agg(last_activity_of("last_activity"))
        .join(component_labels, "user_key", "left")
        .withColumn("component", coalesce("component", "user_key"))
    )
    members = save(members, "group_members")
    groups = members.groupBy("component").agg(
        F.min("user_key").alias("group_key"),
        count("*").alias("group_size"),
        F.max("last_activity").alias("group_last_activity"),
    )
    group_status = groups.withColumn(
        "group_inactive", is_idle(idle_seconds, now, "group_last_activity")
    )
    return skew_aware_join(members, group_status, "component").drop(
        "component", "last_activity"
    )
