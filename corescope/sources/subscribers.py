"""Subscriber provisioning: the current-profile table and flattened plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corescope.functions.text import rate_bps

_AMBR = T.StructType([T.StructField("uplink", T.StringType()), T.StructField("downlink", T.StringType())])
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("plmnID", T.StringType()),
        T.StructField("ueId", T.StringType()),
        T.StructField("AccessAndMobilitySubscriptionData", T.StructType([T.StructField("subscribedUeAmbr", _AMBR)])),
        T.StructField(
            "SessionManagementSubscriptionData",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("singleNssai", T.StructType([T.StructField("sst", T.IntegerType()), T.StructField("sd", T.StringType())])),
                        T.StructField(
                            "dnnConfigurations",
                            T.MapType(
                                T.StringType(),
                                T.StructType(
                                    [
                                        T.StructField("sessionAmbr", _AMBR),
                                        T.StructField(
                                            "5gQosProfile",
                                            T.StructType([T.StructField("5qi", T.IntegerType()), T.StructField("priorityLevel", T.IntegerType())]),
                                        ),
                                    ]
                                ),
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)


def subscriber_identity(ue_id):
    """ue_id with surrounding white space removed (case kept)."""
    return F.regexp_replace(ue_id, r"^\s+|\s+$", "")


def latest_changes(history: DataFrame) -> DataFrame:
    """The winning change per subscriber, deletions (NULL profile) included:
    the latest updated_at, then the greater profile text, NULL lowest.

    A max over (updated_at, profile) is associative and commutative, so any
    order or batching of the history gives the same winner, and an older
    change arriving late never beats a newer one."""
    rows = history.select(subscriber_identity(F.col("ue_id")).alias("ue_id"), "plmn_id", "updated_at", "profile")
    win = F.max(F.struct("updated_at", "profile", "plmn_id"))
    return rows.groupBy("ue_id").agg(win.alias("_w")).select(
        "ue_id", F.col("_w.plmn_id").alias("plmn_id"), F.col("_w.updated_at").alias("updated_at"),
        F.col("_w.profile").alias("profile"),
    )


def current_profiles(history: DataFrame) -> DataFrame:
    """Current profile per subscriber; deprovisioned subscribers give no row."""
    latest = latest_changes(history).where(F.col("profile").isNotNull())
    return latest.select(
        "ue_id", F.regexp_replace(F.col("ue_id"), "^imsi-", "").alias("imsi"), "plmn_id", "updated_at", "profile"
    )


def merge_profiles(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Upsert a batch of provisioning changes into the stored state (which
    keeps deletions as NULL-profile tombstones so late, older changes lose)."""
    both = changes if state is None else state.select(*changes.columns).unionByName(changes)
    return latest_changes(both)


def subscriber_plans(current: DataFrame) -> DataFrame:
    """One row per (subscriber, slice element, data network) with session and
    subscriber bit rates in bits per second and the QoS class."""
    p = F.from_json(F.col("profile"), PROFILE_SCHEMA)
    staged = current.select("imsi", p.alias("_p"))
    slices = staged.select(
        "imsi", F.col("_p.AccessAndMobilitySubscriptionData.subscribedUeAmbr").alias("_ue"),
        F.explode(F.col("_p.SessionManagementSubscriptionData")).alias("_s"),
    )
    dnns = slices.select("imsi", "_ue", "_s.singleNssai", F.explode(F.col("_s.dnnConfigurations")).alias("dnn", "_c"))
    return dnns.select(
        "imsi",
        F.col("singleNssai.sst").alias("sst"),
        F.col("singleNssai.sd").alias("sd"),
        "dnn",
        rate_bps(F.col("_c.sessionAmbr.uplink")).alias("uplink_bps"),
        rate_bps(F.col("_c.sessionAmbr.downlink")).alias("downlink_bps"),
        rate_bps(F.col("_ue.uplink")).alias("ue_uplink_bps"),
        rate_bps(F.col("_ue.downlink")).alias("ue_downlink_bps"),
        F.col("_c.5gQosProfile.5qi").alias("five_qi"),
        F.col("_c.5gQosProfile.priorityLevel").alias("priority_level"),
    )
