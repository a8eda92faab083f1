"""Data-quality audits of the landed exports, lookups and buyer comments.

Each audit explains a way in which the weekly KPIs can be distorted (repeated
keys, unmapped lookups, unreadable dates, comments that follow no rule) so that
the owners of the data can fix it at the source.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.functions.dates import due_timestamp
from procurelens.functions.flags import delivered_flag
from procurelens.functions.rules import DEFAULT_RULES, CommentRule
from procurelens.operators import comments, quality, snapshots
from procurelens.operators.snapshots import LINE_KEY, SNAPSHOT_KEY, first_by, landed_once
from procurelens.plans.weekly import WeeklyInputs, po_comments_frame
from procurelens.sources.tables import Tables

NULL_COMMENT = "null comment"
NO_RULE = "no rule"


def classified_comments(buyer_comments: DataFrame, rules: Sequence[CommentRule] = DEFAULT_RULES) -> DataFrame:
    """Each landed comment row once with its rule, validity, date and expiry."""
    return comments.classify(landed_once(buyer_comments), "comment", rules)


def comment_classification(spark: SparkSession, root: str) -> DataFrame:
    """Which rule each buyer comment matches, with its parsed date and expiry."""
    bc = Tables(spark, root).buyer_comments.where(F.col("comment").isNotNull())
    return classified_comments(bc).select(
        "source_file", "source_row", "batch_date", "comment", "rule", "validity_days",
        "comment_date", "expires",
    )


def comment_validation_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why each weekly line's comment passes or fails validation."""
    v = po_comments_frame(WeeklyInputs.load(spark, root), with_reason=True)
    return v.select(
        "batch_date", "po", "pos", "ev", "comment_file", "comment_row", "rule", "reason", "comment_valid"
    )


def comment_rule_mix(spark: SparkSession, root: str) -> DataFrame:
    """Weekly count of comments per matched rule, incl. null and unruled comments.

    Copies of a file row are identical, so they collapse in a narrow
    aggregation on (week, rule, file row) instead of a full-row dedupe."""
    c = comments.classify(Tables(spark, root).buyer_comments.where(F.col("source_file").contains(".xlsx")))
    rule = (
        F.when(F.col("comment").isNull(), F.lit(NULL_COMMENT))
        .when(F.col("rule").isNull(), F.lit(NO_RULE))
        .otherwise(F.col("rule"))
    )
    dated = F.col("rule").isNotNull() & F.col("comment_date").isNotNull()
    per_row = c.groupBy("batch_date", rule.alias("rule"), "source_file", "source_row").agg(
        F.max(dated).alias("_dated")
    )
    return per_row.groupBy("batch_date", "rule").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("_dated")).alias("dated_ok"),
    )


def comment_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Lines with more than one comment in a week.

    Only comments of keys with several file rows are deduplicated and
    counted in full (see ``rows_of_repeated_keys``)."""
    raw = Tables(spark, root).buyer_comments.where(
        F.col("source_file").contains(".xlsx") & F.col("po").isNotNull()
        & F.col("pos").isNotNull() & F.col("ev").isNotNull()
    )
    c = landed_once(rows_of_repeated_keys(raw))
    return (
        c.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.count_distinct("comment").alias("distinct_texts"),
        )
        .where(F.col("row_count") > 1)
    )


def comment_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per comment file: rows, null keys, rows keyed to a line of the week,
    rows following a rule, latest landing.

    Copies of a file row are identical, so per-row flags are collapsed with a
    narrow aggregation on (file, row) before counting per file."""
    t = Tables(spark, root)
    c = comments.classify(t.buyer_comments)
    present = t.po_lines.where(F.col("po").isNotNull()).select(*SNAPSHOT_KEY).distinct().withColumn(
        "_present", F.lit(True)
    )
    tagged = c.join(present, list(SNAPSHOT_KEY), "left")
    per_row = tagged.groupBy("source_file", "source_row").agg(
        F.min("batch_date").alias("batch_date"),
        F.max(F.col("po").isNull() | F.col("pos").isNull() | F.col("ev").isNull()).alias("_null_key"),
        F.max(F.coalesce(F.col("_present"), F.lit(False))).alias("_matched"),
        F.max(F.col("rule").isNotNull()).alias("_ruled"),
        F.max("loaded_at").alias("_loaded"),
    )
    return per_row.groupBy("source_file").agg(
        F.min("batch_date").alias("batch_date"),
        F.max(F.col("source_file").contains(".xlsx")).alias("read"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("_null_key")).alias("null_keys"),
        F.count_if(F.col("_matched")).alias("matched"),
        F.count_if(F.col("_ruled")).alias("ruled"),
        F.max("_loaded").alias("last_loaded"),
    )


def latest_comment_per_line(spark: SparkSession, root: str) -> DataFrame:
    """The current comment of each line, from the most recent week that has one."""
    # Copies of a file row are identical, so picking one row per line needs
    # no separate copy dedupe: one ranked window, one shuffle.
    c = Tables(spark, root).buyer_comments.where(
        F.col("source_file").contains(".xlsx") & F.col("po").isNotNull() & F.col("pos").isNotNull()
        & F.col("ev").isNotNull() & F.col("comment").isNotNull()
    )
    order = [F.col("batch_date").desc()] + snapshots.latest_first()
    return first_by(c, list(LINE_KEY), order).select(
        "po", "pos", "ev", "batch_date", "comment", "source_file"
    )


def orphan_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments naming lines absent from their week's export, with the last
    earlier week the line was present."""
    t = Tables(spark, root)
    c = snapshots.weekly_comments(t.buyer_comments).where(
        F.col("po").isNotNull() & F.col("pos").isNotNull() & F.col("ev").isNotNull()
    )
    # Only lines with a full key can be named by a keyed comment; filtering
    # here keeps both uses of the presence table identical, so it is built once.
    presence = (
        t.po_lines.where(
            F.col("batch_date").isNotNull() & F.col("po").isNotNull() & F.col("pos").isNotNull()
            & F.col("ev").isNotNull()
        )
        .select(*SNAPSHOT_KEY).distinct()
    )
    orphans = c.join(presence, list(SNAPSHOT_KEY), "left_anti").select(
        "batch_date", "source_file", "source_row", *LINE_KEY
    )
    earlier = presence.select(*LINE_KEY, F.col("batch_date").alias("_seen"))
    seen = (
        orphans.join(earlier, list(LINE_KEY), "left")
        .groupBy("batch_date", "source_file", "source_row", *LINE_KEY)
        .agg(F.max(F.when(F.col("_seen") < F.col("batch_date"), F.col("_seen"))).alias("last_seen"))
    )
    return seen.select("batch_date", "source_file", "source_row", *LINE_KEY, "last_seen")


def note_set_fingerprint(comments: DataFrame) -> DataFrame:
    """Per ``(batch_date, po, pos, ev)``: an order-free fingerprint of the set of
    distinct non-null comment texts (count, total length and two independent
    64-bit hash sums), built with map-side combined aggregations instead of
    collecting the texts, so a line with very many notes costs no memory.
    Equal sets give equal fingerprints; different sets collide with
    probability about 2^-128."""
    distinct = comments.where(F.col("comment").isNotNull()).select(*SNAPSHOT_KEY, "comment").distinct()
    return distinct.groupBy(*SNAPSHOT_KEY).agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.length("comment").cast("bigint")).alias("chars"),
            F.sum(F.xxhash64(F.lit("a"), "comment").cast("decimal(38,0)")).alias("h1"),
            F.sum(F.xxhash64(F.lit("b"), "comment").cast("decimal(38,0)")).alias("h2"),
        ).alias("notes")
    )


def stale_comments(spark: SparkSession, root: str, min_streak: int = 4) -> DataFrame:
    """Open lines whose note set has stayed the same for ``min_streak`` or more
    consecutive weeks (gaps-and-islands over the weekly snapshots)."""
    inputs = WeeklyInputs.load(spark, root)
    lines = snapshots.with_delivered(snapshots.weekly_lines(inputs.po_lines)).where(~F.col("delivered"))
    # The fingerprint starts from distinct (line, text) pairs, so landed copies
    # need no separate dedupe.
    notes = note_set_fingerprint(
        inputs.buyer_comments.where(F.col("source_file").contains(snapshots.COMMENT_FILE_MARK))
    )
    open_noted = lines.select(*SNAPSHOT_KEY).join(notes, list(SNAPSHOT_KEY))
    week_no = F.floor(F.datediff(F.col("batch_date"), F.lit("1970-01-05").cast("date")) / 7)
    by_notes = Window.partitionBy(*LINE_KEY, "notes").orderBy("batch_date")
    islands = open_noted.withColumn("_island", week_no - F.row_number().over(by_notes))
    streaks = islands.withColumn(
        "streak",
        F.row_number().over(Window.partitionBy(*LINE_KEY, "notes", "_island").orderBy("batch_date")).cast("int"),
    )
    return streaks.where(F.col("streak") >= min_streak).select(*SNAPSHOT_KEY, "streak")


def lookup_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Lookup keys that are null or listed more than once."""
    t = Tables(spark, root)

    def dups(df: DataFrame, name: str, key: Column, values: list[str]) -> DataFrame:
        return (
            df.groupBy(key.alias("key_text"))
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(F.struct(*values)).alias("distinct_values"),
            )
            .where(F.col("key_text").isNull() | (F.col("row_count") > 1))
            .select(F.lit(name).alias("lookup"), "key_text", "row_count", "distinct_values")
        )

    return dups(t.pep_programs, "pep_programs", F.col("pep"), ["program"]).unionByName(
        dups(t.supplier_owners, "supplier_owners", F.col("supplier_id").cast("string"), ["area", "buyer"])
    )


def unmapped_peps(spark: SparkSession, root: str) -> DataFrame:
    """Project elements on order lines with no program, and whether a program
    entry differs from them only by case or surrounding blanks."""
    t = Tables(spark, root)
    lines = snapshots.weekly_lines(t.po_lines).where(F.col("pep").isNotNull())
    programs = t.pep_programs.select("pep")
    unmapped = lines.join(programs, "pep", "left_anti")
    near = programs.select(F.lower(F.trim("pep")).alias("_norm")).distinct().withColumn("_near", F.lit(True))
    counted = unmapped.groupBy("batch_date", "pep").agg(F.count(F.lit(1)).alias("lines"))
    return (
        counted.withColumn("_norm", F.lower(F.trim("pep")))
        .join(near, "_norm", "left")
        .select("batch_date", "pep", "lines", F.coalesce(F.col("_near"), F.lit(False)).alias("near_match"))
    )


def unowned_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers on order lines without an owner entry."""
    t = Tables(spark, root)
    lines = snapshots.weekly_lines(t.po_lines).where(F.col("supplier_id").isNotNull())
    owners = t.supplier_owners.select("supplier_id")
    return (
        lines.join(owners, "supplier_id", "left_anti")
        .groupBy("batch_date", "supplier_id")
        .agg(F.min("supplier").alias("supplier"), F.count(F.lit(1)).alias("lines"))
    )


def supplier_name_changes(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers whose name text changes across exports, one row per name."""
    rows = landed_once(
        Tables(spark, root).po_lines.where(F.col("po").isNotNull() & F.col("supplier_id").isNotNull())
    ).where(F.col("supplier").isNotNull())
    names = rows.groupBy("supplier_id", "supplier").agg(
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
        F.count(F.lit(1)).alias("row_count"),
    )
    n_names = F.count(F.lit(1)).over(Window.partitionBy("supplier_id"))
    return names.withColumn("_names", n_names).where(F.col("_names") > 1).drop("_names")


def unmatched_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of notifications that cannot be attributed, with the reason."""
    t = Tables(spark, root)
    return quality.unmatched_notifications(
        snapshots.weekly_notifications(t.quality_notes), t.po_lines.where(F.col("po").isNotNull())
    )


def rows_of_repeated_keys(raw: DataFrame, keys: Sequence[str] = SNAPSHOT_KEY) -> DataFrame:
    """Landed rows whose ``keys`` have more than one distinct file row.

    Distinct file rows per key are counted from the key and file columns only
    (copies collapse map-side); the repeated keys then filter the full rows
    with a null-safe semi-join. Adaptive execution measures the repeated keys
    once they are computed and broadcasts them only when that measured size
    is under its threshold, else keeps the shuffle join, so the key set is
    computed once. Full rows of keys landed once move only if the join
    shuffles."""
    keys = list(keys)
    repeated = (
        raw.select(*keys, "source_file", "source_row").distinct()
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        .select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    )
    match = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        match = cond if match is None else match & cond
    return raw.join(repeated, match, "left_semi")


def snapshot_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Line keys landed more than once in a week, with the file that stands.

    Keys are counted first (a narrow, map-side combined aggregation); only
    rows of repeated keys are then deduplicated and compared (see
    ``rows_of_repeated_keys``); the join is null-safe so keys with null parts
    stay together. A 64-bit hash stands for all other columns of a row, so that
    none of them is shuffled."""
    raw = Tables(spark, root).po_lines.where(F.col("po").isNotNull())
    landing = ("source_file", "source_row", "loaded_at")
    # Hashes skip nulls, so each column also says whether it is null.
    content = [part for c in raw.columns if c not in landing + SNAPSHOT_KEY for part in (F.col(c).isNull(), F.col(c))]
    narrow = raw.select(*SNAPSHOT_KEY, *landing, F.xxhash64(*content).alias("_content"))
    return landed_once(rows_of_repeated_keys(narrow)).groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.max_by("source_file", F.struct("loaded_at", "source_file", "source_row")).alias("winning_file"),
        (F.min("_content") != F.max("_content")).alias("differing"),
    )


def correction_impact(spark: SparkSession, root: str) -> DataFrame:
    """Late correction rows that replace a line's weekly values, and whether
    they flip its delivered flag."""
    raw = Tables(spark, root).po_lines.where(F.col("po").isNotNull())
    rows = landed_once(rows_of_repeated_keys(raw)).withColumn("delivered", delivered_flag())
    precedence = F.struct("loaded_at", "source_file", "source_row")
    picked = F.struct("source_file", "qty_del", "delivered", "loaded_at")
    agg = (
        rows.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min_by(picked, precedence).alias("_orig"),
            F.max_by(picked, precedence).alias("_win"),
        )
        .where(F.col("_n") > 1)
    )
    return agg.select(
        *SNAPSHOT_KEY,
        F.col("_orig.source_file").alias("original_file"),
        F.col("_win.source_file").alias("winning_file"),
        F.col("_orig.qty_del").alias("qty_del_before"),
        F.col("_win.qty_del").alias("qty_del_after"),
        F.col("_orig.delivered").alias("delivered_before"),
        F.col("_win.delivered").alias("delivered_after"),
        F.expr("CAST(timestampdiff(DAY, _orig.loaded_at, _win.loaded_at) AS INT)").alias("days_late"),
    )


def unparsed_due_dates(spark: SparkSession, root: str) -> DataFrame:
    """Expected-date texts that do not read as dates, so never count as due or late."""
    rows = landed_once(
        Tables(spark, root).po_lines.where(F.col("po").isNotNull() & F.col("date_stat").isNotNull())
    )
    return (
        rows.where(due_timestamp("date_stat").isNull())
        .groupBy("date_stat")
        .agg(F.count(F.lit(1)).alias("row_count"), F.min("batch_date").alias("first_batch"))
    )


def comment_audit_sample(spark: SparkSession, root: str, k: int = 20, seed: int = 17) -> DataFrame:
    """A reproducible random sample of up to ``k`` unruled free-text comments
    per comment file.

    Each eligible row gets a pseudo-random key from a hash of the seed and its
    file position; the ``k`` smallest keys per file form a uniform sample
    without replacement. The per-file limit runs partially before the shuffle,
    so a very large file sends at most ``k`` rows per task."""
    c = classified_comments(
        Tables(spark, root).buyer_comments.where(
            F.col("source_file").contains(".xlsx") & F.col("comment").isNotNull()
        )
    ).where(F.col("rule").isNull())
    key = F.xxhash64(F.lit(seed), F.col("source_file"), F.col("source_row"))
    w = Window.partitionBy("source_file").orderBy(key, F.col("source_row"))
    return (
        c.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") <= k)
        .select("source_file", "source_row", "batch_date", "comment")
    )

