"""Per-transaction context: stored features, customer profiles, velocity and history.

Skew is the main concern here. One guest-checkout customer can hold a large
share of all rows, so no operator partitions raw rows by customer alone:

* ``velocity_24h`` sums the rows of each (customer, instant) first and runs over
  ranges of instants, so a busy customer, even a busy hour of one, spans many tasks.
* Point-in-time history ("was this country or device seen strictly earlier?")
  is the first-seen time of each (customer, value) pair, pre-aggregated and
  joined back on (customer, value); a hot key there is split by adaptive
  skew-join handling because the small side has one row per key.

Stores (features, profiles) are latest-row-wins tables; merging uses
partial aggregation (``max_by``) so a key's rows are never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.time import MICROS_PER_DAY
from txrisk.operators.ordering import running

# --- feature maps --------------------------------------------------------------


def feature_map(entries: Column) -> Column:
    """map<string,double> of a list of (name, value) entries.

    A name repeated within the list keeps its last entry; entries whose name
    is null or whose value is null or NaN are then dropped. Names are exact.
    A null or empty list gives an empty map.
    """
    arr = F.coalesce(entries, F.array().cast("array<struct<name:string,value:double>>"))
    n = F.size(arr)
    last = F.filter(arr, lambda x, i: ~F.exists(
        F.slice(arr, i + 2, F.greatest(n - i - 1, F.lit(0))),
        lambda y: y["name"].eqNullSafe(x["name"])))
    last = F.when(F.size(F.array_distinct(arr["name"])) == n, arr).otherwise(last)  # few lists repeat a name
    kept = F.filter(last, lambda x: x["name"].isNotNull() & x["value"].isNotNull() & ~F.isnan(x["value"]))
    return F.map_from_entries(kept)


def latest_features(loads: DataFrame, copies: str | None = None) -> DataFrame:
    """Current feature store: one row per id from its latest load.

    Columns: transaction_id, features (map), updated_at, n_loads. ``copies``
    names the column that says how many loads a row stands for, one by default.
    """
    return (loads.groupBy("transaction_id")
                 .agg(F.max_by("features", "loaded_at").alias("_entries"),
                      F.max("loaded_at").alias("updated_at"),
                      F.sum(F.col(copies) if copies else F.lit(1)).alias("n_loads"))
                 .select("transaction_id", feature_map(F.col("_entries")).alias("features"),
                         "updated_at", "n_loads"))


def attach_features(rows: DataFrame, store: DataFrame, own: str | None = None) -> DataFrame:
    """Left-join each row with its stored feature map (empty map when none).

    When ``own`` names a map column of the row, a non-empty own map is used
    in place of the stored one.
    """
    stored = store.select("transaction_id", F.col("features").alias("_stored"))
    out = rows.join(stored, "transaction_id", "left")
    empty = F.create_map().cast("map<string,double>")
    chosen = F.coalesce(F.col("_stored"), empty)
    if own is not None:
        chosen = F.when(F.size(F.col(own)) > 0, F.col(own)).otherwise(chosen)
    return out.withColumn("features", chosen).drop("_stored")


# --- customer profiles ---------------------------------------------------------


def _drop_null_elements(arr: Column) -> Column:
    return F.filter(arr, lambda x: x.isNotNull())


def latest_profiles(snapshots: DataFrame) -> DataFrame:
    """Current profile per customer: the latest snapshot, null list elements dropped."""
    latest = (snapshots.filter(F.col("customer_id").isNotNull())
                       .groupBy("customer_id")
                       .agg(F.max_by(F.struct("tx_count_24h", "usual_countries", "known_devices"),
                                     "updated_at").alias("_p"),
                            F.max("updated_at").alias("updated_at")))
    return latest.select(
        "customer_id",
        F.col("_p.tx_count_24h").alias("tx_count_24h"),
        _drop_null_elements(F.col("_p.usual_countries")).alias("usual_countries"),
        _drop_null_elements(F.col("_p.known_devices")).alias("known_devices"),
        "updated_at")


def attach_context(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each row with its customer's current profile, with defaults.

    No profile or a null customer gives count 1 and empty lists; a null count
    becomes 1 and a null list empty.
    """
    p = profiles.select("customer_id", F.col("tx_count_24h").alias("_n"),
                        F.col("usual_countries").alias("_uc"), F.col("known_devices").alias("_kd"))
    empty = F.array().cast("array<string>")
    return (rows.join(p, "customer_id", "left")
                .withColumns({"tx_count_24h": F.coalesce(F.col("_n"), F.lit(1).cast("long")),
                              "usual_countries": F.coalesce(F.col("_uc"), empty),
                              "known_devices": F.coalesce(F.col("_kd"), empty)})
                .drop("_n", "_uc", "_kd"))


# --- 24-hour velocity ------------------------------------------------------------


def velocity_24h(rows: DataFrame, customer: str = "customer_id", ts: str = "transaction_timestamp",
                 out: str = "tx_count_24h", first_times: dict[str, str] | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Add ``out``: rows of the same customer with time in (t - 24 h, t].

    The row itself, rows at the same instant and repeated rows all count. A
    row enters its customer's count at its time and leaves it 24 hours later;
    the count is the running sum of both. Only instants are summed, not rows,
    and a range of instants is a task's share, however busy a customer is.

    ``first_times`` maps output names to value columns: each output is the
    time of the customer's first row so far with a non-empty value there.
    """
    firsts = first_times or {}
    at = F.unix_micros(F.col(ts))
    enters = F.struct(at.alias("_at"), F.lit(1).alias("_n"), F.lit(True).alias("_row"),
                      *[F.when(_present(F.col(v)), F.col(ts)).alias(name) for name, v in firsts.items()])
    leaves = F.struct((at + MICROS_PER_DAY).alias("_at"), F.lit(-1).alias("_n"), F.lit(False).alias("_row"),
                      *[F.lit(None).cast("timestamp").alias(name) for name in firsts])
    changes = (rows.select(F.col(customer).alias("_who"), F.inline(F.array(enters, leaves)))
                   .groupBy("_who", "_at").agg(F.sum("_n").alias(out), F.bool_or("_row").alias("_row"),
                                               *[F.min(name).alias(name) for name in firsts]))
    counts = running(changes, "_who", ["_at"], [out], list(firsts), partitions=partitions).filter("_row").drop("_row")
    same = F.col(customer).eqNullSafe(F.col("_who")) & (at == F.col("_at"))
    return rows.drop(out, *firsts).join(counts, same, "left").drop("_who", "_at")


# --- point-in-time history -------------------------------------------------------


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def first_seen(rows: DataFrame, value: str, customer: str = "customer_id",
               ts: str = "transaction_timestamp") -> DataFrame:
    """Earliest time each (customer, non-empty value) pair occurs."""
    return (rows.filter(_present(F.col(value)) & F.col(customer).isNotNull() & F.col(ts).isNotNull())
                .groupBy(customer, value).agg(F.min(ts).alias("_first")))


def first_seen_updates(rows: DataFrame, value: str, kept: DataFrame | None = None,
                       customer: str = "customer_id", ts: str = "transaction_timestamp") -> DataFrame:
    """First-seen rows of ``rows`` that improve a table of kept first-seen rows.

    A (customer, value) pair is kept when it is new, or when it now has an
    earlier time than every kept time of the pair (rows that arrive out of
    order). Appending only these rows makes the kept table grow with the
    distinct pairs rather than with pairs times batches; the minimum time of
    every pair over the kept table and the updates stays the same.
    """
    fresh = first_seen(rows, value, customer, ts)
    if kept is None:
        return fresh
    best = kept.groupBy(customer, value).agg(F.min("_first").alias("_kept"))
    return (fresh.join(best, [customer, value], "left")
                 .filter(F.col("_kept").isNull() | (F.col("_first") < F.col("_kept")))
                 .drop("_kept"))


def history_flags(rows: DataFrame, customer: str = "customer_id", ts: str = "transaction_timestamp",
                  country: str = "country", device: str = "device_id",
                  earlier: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Add point-in-time history flags used by the geo and device policies.

    When ``rows`` already carry ``_fc`` and ``_fd`` (the customer's earliest
    times with a country and with a device, see ``velocity_24h``), they are
    used as they are. ``earlier`` adds first-seen tables of (customer,
    country) and (customer, device) pairs from rows not in ``rows``.

    ``has_country_history`` / ``has_device_history``: the customer has a
    strictly earlier row with a non-empty country / device.
    ``country_known`` / ``device_known``: this exact country / device appears
    in a strictly earlier row of the customer.
    """
    fc = first_seen(rows, country, customer, ts)
    fd = first_seen(rows, device, customer, ts)
    if earlier is not None:
        # First-seen times kept from rows no longer in ``rows`` (same layout as first_seen).
        fc = fc.unionByName(earlier[0]).groupBy(customer, country).agg(F.min("_first").alias("_first"))
        fd = fd.unionByName(earlier[1]).groupBy(customer, device).agg(F.min("_first").alias("_first"))
        rows = rows.drop("_fc", "_fd")
    t = F.col(ts)
    out = (rows.join(fc.withColumnRenamed("_first", "_c_first"), [customer, country], "left")
               .join(fd.withColumnRenamed("_first", "_d_first"), [customer, device], "left"))
    if "_fc" not in rows.columns or "_fd" not in rows.columns:
        firsts = (fc.groupBy(customer).agg(F.min("_first").alias("_fc"))
                    .join(fd.groupBy(customer).agg(F.min("_first").alias("_fd")), customer, "full"))
        out = out.drop("_fc", "_fd").join(firsts, customer, "left")
    return (out.withColumns({
        "has_country_history": F.coalesce(F.col("_fc") < t, F.lit(False)),
        "has_device_history": F.coalesce(F.col("_fd") < t, F.lit(False)),
        "country_known": F.coalesce(F.col("_c_first") < t, F.lit(False)),
        "device_known": F.coalesce(F.col("_d_first") < t, F.lit(False)),
    }).drop("_c_first", "_d_first", "_fc", "_fd"))


def customer_history(rows: DataFrame, customer: str = "customer_id", ts: str = "transaction_timestamp",
                     country: str = "country", device: str = "device_id") -> DataFrame:
    """Add ``usual_countries`` and ``known_devices``: sorted distinct values of strictly earlier rows.

    The per-customer value lists hold one entry per distinct value (not per
    row) and are pre-aggregated before the join, so the work per customer is
    bounded by its distinct values; the output arrays themselves are that size.
    """
    def seen(value: str, alias: str) -> DataFrame:
        # One entry per distinct value, sorted by value once per customer, so
        # each row only filters the list by time and the result stays sorted.
        return (first_seen(rows, value, customer, ts)
                .groupBy(customer)
                .agg(F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_first").alias("t"))))
                     .alias(alias)))

    t = F.col(ts)
    out = (rows.join(seen(country, "_countries"), customer, "left")
               .join(seen(device, "_devices"), customer, "left"))

    def before(alias: str) -> Column:
        arr = F.coalesce(F.col(alias), F.array().cast("array<struct<v:string,t:timestamp>>"))
        return F.transform(F.filter(arr, lambda e: e["t"] < t), lambda e: e["v"])

    return (out.withColumns({"usual_countries": before("_countries"), "known_devices": before("_devices")})
               .drop("_countries", "_devices"))
