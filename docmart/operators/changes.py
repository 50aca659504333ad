"""Change feed of the bucket collection: lateness, hourly counts, versions, current state.

Events sharing a ``change_id`` are copies and count once. Per document key,
events apply in (cluster_time, change_id) order, whatever order they arrived.
The current state of a key depends only on its last effective event, which
is a ``max_by`` aggregate: it combines map-side, so a hot key costs no more
than any other and replaying an event changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart import schemas
from docmart.functions.times import DAY_US, slot_of

OPENING = ("insert", "replace", "update")
HOUR_US = 3_600_000_000


def lateness_us() -> Column:
    """Microseconds between an event happening and arriving."""
    return F.unix_micros("received_at") - F.unix_micros("cluster_time")


def late_events(changes: DataFrame, allowed_delay_us: int = HOUR_US) -> DataFrame:
    """Events that arrived more than ``allowed_delay_us`` after they happened.

    Copies of an event are identical rows, so ``distinct`` keeps one.
    """
    return (
        changes.select(
            "change_id", "document_key", "operation_type", "cluster_time", "received_at",
            lateness_us().alias("lateness_us"),
        )
        .where(F.col("lateness_us") > allowed_delay_us)
        .distinct()
    )


def hourly_change_counts(changes: DataFrame) -> DataFrame:
    """Distinct events per UTC clock hour of ``cluster_time`` and operation type.

    Copies are identical rows, so the columns are narrowed and then made
    distinct, a hash aggregate over three small columns.
    """
    return (
        changes.select("change_id", "cluster_time", "operation_type").distinct()
        .groupBy(F.window("cluster_time", "1 hour").alias("w"), "operation_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "operation_type", "events")
    )


def is_opening(op: Column, doc: Column) -> Column:
    """Events that set a document: insert, replace, or update with a document."""
    return op.isin(*OPENING) & doc.isNotNull()


def is_effective(op: Column, doc: Column) -> Column:
    """Events that change the state of their key (updates without a document do not)."""
    return is_opening(op, doc) | (op == "delete")


def event_order() -> Column:
    """Sort key of events within a document key."""
    return F.struct("cluster_time", "change_id")


def last_effective_events(changes: DataFrame) -> DataFrame:
    """Per document key, its last effective event: (document_key, event_at, deleted, doc).

    A ``max_by`` aggregate, so copies and replays of an event are harmless.
    """
    op, doc = F.col("operation_type"), F.col("full_document")
    eff = changes.where(is_effective(op, doc))
    last = eff.groupBy("document_key").agg(
        F.max_by(F.struct((op == "delete").alias("deleted"), doc.alias("doc")), event_order()).alias("e"),
        F.max(event_order()).alias("event_at"),
    )
    return last.select("document_key", "event_at", "e.deleted", "e.doc")


def document_columns(doc: Column, key: Column) -> list[Column]:
    """Collection columns taken from a document struct, with ``_id`` from the key."""
    return [key.alias("_id")] + [doc.getField(n).alias(n) for n in schemas.BUCKET.fieldNames()[1:]]


def apply_changes(collection: DataFrame, changes: DataFrame) -> DataFrame:
    """The collection after applying every change event in order.

    Documents with no effective event keep their values; a key's last
    effective event either sets the document or deletes it.
    """
    last = last_effective_events(changes)
    kept = collection.join(last.select(F.col("document_key").alias("_id")), "_id", "left_anti")
    changed = last.where(~F.col("deleted")).select(*document_columns(F.col("doc"), F.col("document_key")))
    return kept.select(*schemas.BUCKET.fieldNames()).unionByName(changed)


def next_time_within_key(
    events: DataFrame,
    key: str | list[str],
    time: str,
    tiebreak: str,
    out: str = "next_time",
    slot_us: int = DAY_US,
) -> DataFrame:
    """Add ``out``: the ``time`` of the next event of the same ``key`` in
    (time, tiebreak) order, null for a key's last event.

    A window over a whole key would put a hot key in one task. Instead the
    lead is taken within (key, time slot), and a slot's last event takes the
    first time of the key's next non-empty slot, found by a window over one
    row per (key, slot). A hot key's events spread over its slots.
    """
    keys = [key] if isinstance(key, str) else list(key)
    e = events.withColumn("_slot", slot_of(time, slot_us))
    within = Window.partitionBy(*keys, "_slot").orderBy(time, tiebreak)
    e = e.withColumn("_next_in_slot", F.lead(time).over(within))
    slots = e.groupBy(*keys, "_slot").agg(F.min(time).alias("_first"))
    across = Window.partitionBy(*keys).orderBy("_slot")
    slots = slots.select(*keys, "_slot", F.lead("_first").over(across).alias("_next_slot"))
    return (
        e.join(slots, [*keys, "_slot"], "left")
        .withColumn(out, F.coalesce("_next_in_slot", "_next_slot"))
        .drop("_slot", "_next_in_slot", "_next_slot")
    )


def version_history(changes: DataFrame) -> DataFrame:
    """One row per document version with its validity interval.

    Opening events start versions; the next opening event or delete of the
    same key ends them. Updates without a document are ignored.
    """
    op, doc = F.col("operation_type"), F.col("full_document")
    # Copies are identical rows: narrow to the needed fields, then make them
    # distinct (a hash aggregate), so whole documents are never shuffled.
    eff = (
        changes.where(is_effective(op, doc))
        .select(
            "document_key", "change_id", "cluster_time", "operation_type",
            F.col("full_document.account_id").alias("account_id"),
            F.col("full_document.transaction_count").alias("transaction_count"),
        )
        .distinct()
    )
    with_next = next_time_within_key(eff, "document_key", "cluster_time", "change_id", out="valid_to")
    return with_next.where(F.col("operation_type") != "delete").select(
        "document_key",
        "change_id",
        F.col("cluster_time").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "account_id",
        "transaction_count",
    )


def fact_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Documents whose array elements differ between two states of a collection.

    Equal elements pair off one to one, whatever their order: they are counted
    on both sides, and only the surplus of a side differs.
    """
    def elements(docs: DataFrame, was: int, is_now: int) -> DataFrame:
        return docs.select("_id", F.explode("transactions").alias("element")).select(
            "_id", "element", F.lit(was).alias("was"), F.lit(is_now).alias("is_now")
        )

    both = elements(before, 1, 0).unionByName(elements(after, 0, 1))
    equal = both.groupBy("_id", "element").agg(F.sum("was").alias("was"), F.sum("is_now").alias("is_now"))
    surplus = F.col("is_now") - F.col("was")
    return (
        equal.groupBy("_id")
        .agg(
            F.sum("was").alias("rows_before"),
            F.sum("is_now").alias("rows_after"),
            F.sum(F.greatest(surplus, F.lit(0))).alias("rows_added"),
            F.sum(F.greatest(-surplus, F.lit(0))).alias("rows_removed"),
        )
        .where("rows_added + rows_removed > 0")
    )
