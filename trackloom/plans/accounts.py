"""Account profiles and identity resolution for accounts that belong to the same player."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.conventions import (
    ACCOUNT_FIELD,
    ACCOUNT_MEMBER,
    DEVICE_FIELD,
    DEVICE_MEMBER,
)
from trackloom.functions.json_values import parse_plain_integer
from trackloom.operators.components import component_roots
from trackloom.operators.events import field_text, select_evaluated_once, with_document
from trackloom.operators.joins import salted_join
from trackloom.operators.records import RecordReader
from trackloom.session import cached, new_temp_path, materialize
from trackloom.sources.keyed import KeyedTable
from trackloom.sources.replay import compute_segment_boundaries
from trackloom.sources.tables import Tables

# Device id that producers send when the device is unknown.
PLACEHOLDER_DEVICE = "d000000000000"

# Properties whose latest value is stored in the profile.
PROFILE_PROPERTIES = ("level", "total_pay_money")

# A record timestamp has 17 digits without separators; the limit is an exclusive upper bound on plain integers.
_TIME_DIGITS = r"(....)(..)(..)(..)(..)(..)(...)"
_PLAIN_INTEGER_LIMIT = 10**15


def profile_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the profile table in ``output``. Properties are timestamped so late records cannot overwrite them."""
    property_fields = ", ".join(
        f"{name} struct<time:string,value:bigint>" for name in PROFILE_PROPERTIES
    )
    schema = (
        f"account_id string, first_time string, last_time string, {property_fields}"
    )
    return KeyedTable(spark, f"{output}/profiles", schema, ["account_id"])


def build_profiles(records: DataFrame) -> DataFrame:
    """Aggregate ``records`` into one profile per account.

    Timestamps and (timestamp, value) pairs are packed into order-preserving numbers. Numeric min and max use hash
    aggregation before the shuffle, whereas strings would require sorting all records.
    """

    def format_timestamp(digits: Column) -> Column:
        return F.regexp_replace(
            F.lpad(digits.cast("string"), 17, "0"), _TIME_DIGITS, "$1-$2-$3 $4:$5:$6.$7"
        )

    def get_latest_property(name: str) -> Column:
        packed = F.max(
            F.col("digits").cast("decimal(17,0)") * _PLAIN_INTEGER_LIMIT
            + parse_plain_integer(F.col(name))
        )
        time = format_timestamp(
            F.call_function("div", packed, F.lit(_PLAIN_INTEGER_LIMIT))
        ).alias("time")
        value = (packed % _PLAIN_INTEGER_LIMIT).cast("bigint").alias("value")
        return F.when(packed.isNotNull(), F.struct(time, value)).alias(name)

    return (
        records.filter(F.col("account_id") != "")
        .withColumn("digits", F.regexp_replace("time", r"\D", "").cast("bigint"))
        .groupBy("account_id")
        .agg(
            format_timestamp(F.min("digits")).alias("first_time"),
            format_timestamp(F.max("digits")).alias("last_time"),
            *map(get_latest_property, PROFILE_PROPERTIES),
        )
    )


def upsert_profiles(table: KeyedTable, records: DataFrame) -> None:
    """Upsert profiles from ``records``, writing only changed rows. Loads are idempotent and order-independent."""
    with cached(build_profiles(records)) as incoming, cached(
        table.read(matching=incoming.select("account_id"))
    ) as stored:
        joined = incoming.join(
            stored.select("account_id", F.struct("*").alias("stored")),
            "account_id",
            "left",
        )
        latest_values = {
            name: F.greatest(name, f"stored.{name}")
            for name in ("last_time", *PROFILE_PROPERTIES)
        }
        table.update(
            stored,
            joined.withColumns(
                {
                    "first_time": F.least("first_time", "stored.first_time"),
                    **latest_values,
                }
            ),
        )


def _iter_load_batches(tables: Tables, loads: int) -> Iterator[DataFrame]:
    """Yield batches of messages for consecutive arrival time ranges, each read with predicate pushdown."""
    boundaries = sorted(
        set(compute_segment_boundaries(tables.read("raw_events"), loads))
    )
    for start, end in pairwise([None, *boundaries, None]):
        batch = tables.messages(parts=loads)
        if start is not None:
            batch = batch.filter(
                F.col("arrived_at") >= F.timestamp_millis(F.lit(start))
            )
        if end is not None:
            batch = batch.filter(F.col("arrived_at") < F.timestamp_millis(F.lit(end)))
        yield batch


def upsert_account_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Maintain one latest-state row per account: bootstrap from the archive, then upsert newly converted records.

    A profile has the account's first and last record time, and the level and total payment from the latest record that
    holds each as a plain integer.
    """
    tables = Tables(spark, data_dir)
    table = profile_table(spark, output or new_temp_path(spark, "profiles"))
    reader = RecordReader(
        account_id=ACCOUNT_MEMBER, **{name: name for name in PROFILE_PROPERTIES}
    )
    if table.layers.version == 0:
        upsert_profiles(table, reader.archived(tables.deliveries()))
    normalizer = reader.normalizer(tables.current_rules())
    for batch in _iter_load_batches(tables, loads):
        upsert_profiles(table, reader.converted(batch, normalizer))
    return table.read().withColumns(
        {name: F.col(name)["value"] for name in PROFILE_PROPERTIES}
    )


def extract_account_devices(
    messages: DataFrame, account_key: str, device_key: str
) -> DataFrame:
    """Extract ``account_id`` and a nullable ``device_id`` from each JSON payload that has an account id."""
    id_columns = field_text(account_key).alias("account_id"), field_text(
        device_key
    ).alias("device_id")
    device_id = F.col("device_id")
    return (
        select_evaluated_once(with_document(messages), *id_columns)
        .filter(F.col("account_id") != "")
        .withColumn(
            "device_id", F.when(~device_id.isin("", PLACEHOLDER_DEVICE), device_id)
        )
    )


def build_identities(account_devices: DataFrame) -> DataFrame:
    """Map each account to the minimum account id and the size of its connected component, linked by shared devices.

    Each device links its accounts only to its minimum account id, not pairwise, so the edge count stays linear
    rather than quadratic, even for a device shared by a third of all accounts.
    """
    account_devices = materialize(account_devices.distinct())
    known_device_pairs = account_devices.filter(F.isnotnull("device_id"))
    devices = known_device_pairs.groupBy("device_id").agg(
        F.min("account_id").alias("low"), F.count("*").alias("users")
    )
    edges = (
        salted_join(
            known_device_pairs,
            devices.filter("users > 1"),
            "device_id",
            salt_by="account_id",
        )
        .filter(F.col("account_id") != F.col("low"))
        .select(F.col("account_id").alias("high"), "low")
    )
    # Union the rows to aggregate per account: its own id, its component root, and the devices attributed to it.
    identity_rows = (
        account_devices.select(
            "account_id",
            F.col("account_id").alias("identity_id"),
            F.lit(0).alias("own_devices"),
        )
        .union(component_roots(edges).select("node", "root", F.lit(0)))
        .union(devices.select("low", "low", F.lit(1)))
    )
    accounts = materialize(
        identity_rows.groupBy("account_id").agg(
            F.min("identity_id").alias("identity_id"),
            F.sum("own_devices").alias("own_devices"),
        )
    )
    identity_counts = accounts.groupBy("identity_id").agg(
        F.count("*").alias("accounts"), F.sum("own_devices").alias("devices")
    )
    return salted_join(
        accounts, identity_counts, "identity_id", salt_by="account_id"
    ).select("account_id", "identity_id", "accounts", "devices")


def resolve_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share devices in events or archived records, directly or transitively, into identities.

    Each account gets its group's minimum account id as ``identity_id``, along with the group's account and device
    counts. Empty ids and the placeholder device never link accounts.
    """
    tables = Tables(spark, data_dir)
    return build_identities(
        extract_account_devices(tables.messages(), ACCOUNT_FIELD, DEVICE_FIELD).union(
            extract_account_devices(tables.deliveries(), ACCOUNT_MEMBER, DEVICE_MEMBER)
        )
    )
