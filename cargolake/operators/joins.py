"""Many-to-one joins that broadcast small tables and salt skewed keys when a shuffle is needed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, xxhash64

from cargolake.operators.skew import salts_per_key
from cargolake.sources.scratch import materialize

MAX_BROADCAST_BYTES = 4 * 1024 * 1024

_SALT = "_salt"


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, based on file sizes, without running a job.

    Spark estimates a join's size as the product of its inputs. Joins here are many-to-one, so the
    sum of the input sizes is used when it is lower.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return min(int(plan.stats().sizeInBytes()), input_bytes)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``frame`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table unless it exceeds ``MAX_BROADCAST_BYTES``.

    A table estimated to be over the limit is first materialized to get its actual size, since
    database sources provide no size statistics.
    """
    if estimated_bytes(lookup) > MAX_BROADCAST_BYTES:
        lookup = materialize(lookup)
    return (
        broadcast(lookup) if estimated_bytes(lookup) <= MAX_BROADCAST_BYTES else lookup
    )


def with_known_size(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate that looks too large to broadcast, so joins use its actual size.

    Spark estimates an aggregate from its input size, which can needlessly shuffle the other side.
    """
    return summary if fits_broadcast(summary) else materialize(summary)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str,
    *,
    spread_by: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with at most one row per join key, handling key skew.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled and each hot
    key, including null, is salted: its rows are distributed by a hash of ``spread_by`` and its
    lookup row is replicated for every salt. Hashing keeps salts deterministic across task retries.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Hot key detection scans the key
    columns once; if ``rows`` is itself a join result, pass its base table as ``keys_from``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    num_salts = salts_per_key(rows if keys_from is None else keys_from, key_hash)
    if num_salts is None:
        return rows.join(lookup, keys, how)
    salted_df = rows.withColumn(_SALT, pmod(xxhash64(spread_by), num_salts).cast("int"))
    replicated_df = lookup.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def filter_known_keys(
    rows: DataFrame, known_keys_df: DataFrame, *, spread_by: str
) -> DataFrame:
    """Return the rows whose key is in ``known_keys_df``, a single column of distinct values.

    If the known keys are too large to broadcast, anti-join on the unknown keys instead. There are
    usually few of those, so the rows can be filtered without being shuffled.
    """
    (key,) = known_keys_df.columns
    if fits_broadcast(known_keys_df):
        return rows.join(broadcast(known_keys_df), key, "left_semi")
    unknown_keys_df = materialize(
        rows.select(key).distinct().join(known_keys_df, key, "left_anti")
    )
    non_null_df = rows.filter(col(key).isNotNull())
    return lookup_join(
        non_null_df, unknown_keys_df, key, "left_anti", spread_by=spread_by
    )
