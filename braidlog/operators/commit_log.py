"""Operations on the offset and commit logs that track consumer progress.

The offset log records where each batch starts and whether it finished. The commit log records the
batch's end position in each shard, once per task attempt. A consumer's *checkpoint* is the set of
end positions of its latest finished batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from braidlog.errors import DataLossError, OptionError
from braidlog.functions.numbers import to_sort_key
from braidlog.functions.positions import (
    AFTER_SEQUENCE_NUMBER,
    TYPES_WITH_VALUE,
    SHARD_END,
    is_active,
    row_position,
)
from braidlog.operators import findings
from braidlog.operators.lookup import lookup_join
from braidlog.operators.offsets import (
    active_positions,
    parse_start_positions,
    with_parsed_offset,
)
from braidlog.operators.starts import has_invalid_start, with_parsed_start
from braidlog.schemas import CONSUMER_BATCH, POSITION

ENTRY_KEY = [*CONSUMER_BATCH, "shard_id"]

_MAX_SORT_KEY = "~"


def entries(commits: DataFrame) -> DataFrame:
    """Return the commit from the latest attempt for each consumer, batch and shard."""
    value_cols = [name for name in commits.columns if name not in ENTRY_KEY]
    latest = F.max_by(F.struct(*value_cols), "attempt").alias("entry")
    return commits.groupBy(ENTRY_KEY).agg(latest).select(*ENTRY_KEY, "entry.*")


def with_next_attempt(commits: DataFrame, end_positions: DataFrame) -> DataFrame:
    """Return the commit log entries with ``end_positions`` upserted as the next attempt."""
    updates = end_positions.withColumns(
        {"attempt": F.lit(None), "written_at": F.current_timestamp()}
    )
    is_new = F.isnull("attempt")
    attempt = F.coalesce(F.max("attempt"), F.lit(-1)) + F.bool_or(is_new).cast("int")
    value_cols = [
        name for name in commits.columns if name not in (*ENTRY_KEY, "attempt")
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct(is_new, "attempt"))
    return (
        commits.unionByName(updates.select(commits.columns))
        .groupBy(ENTRY_KEY)
        .agg(attempt.alias("attempt"), latest.alias("entry"))
        .select(*ENTRY_KEY, "attempt", "entry.*")
    )


def require_positions(commits: DataFrame) -> DataFrame:
    """Add a lazy check that raises an error with the commit's key if it has no position."""
    iterator_type = F.col("iterator_type")
    position = F.col("iterator_position")
    is_missing = (
        iterator_type.isNull()
        | position.isNull()
        | (iterator_type.isin(*TYPES_WITH_VALUE) & (position == ""))
    )
    message = F.format_string(
        "The commit of consumer %d, batch %d, %s has no position", *ENTRY_KEY
    )
    validated_position = F.when(is_missing, F.raise_error(message)).otherwise(position)
    return commits.withColumn("iterator_position", validated_position)


def get_batch_entries(commits: DataFrame, consumer_id: int, batch_no: int) -> DataFrame:
    """Return the entries of one batch, raising ``DataLossError`` if there are none."""
    batch_commits = commits.where(
        (F.col("consumer_id") == consumer_id) & (F.col("batch_no") == batch_no)
    )
    if batch_commits.isEmpty():
        raise DataLossError(
            f"Consumer {consumer_id} has no commits for batch {batch_no}"
        )
    return entries(batch_commits)


def purge_old_commits(
    commits: DataFrame, offset_log: DataFrame, retained_batches: int
) -> DataFrame:
    """Drop commits more than ``retained_batches`` behind their consumer's latest batch."""
    if retained_batches < 1:
        raise OptionError(
            f"At least one batch must be retained, not {retained_batches}"
        )
    latest = offset_log.groupBy("consumer_id").agg(F.max("batch_no").alias("current"))
    batch_age = F.zeroifnull(F.col("current") - F.col("batch_no"))
    joined = lookup_join(
        commits, latest, ["consumer_id"], "left", spread_by=["batch_no", "shard_id"]
    )
    return joined.where(batch_age <= retained_batches).select(commits.columns)


def get_finished_batches(offset_log: DataFrame) -> DataFrame:
    """Return the batches that have finished."""
    return offset_log.where(F.col("finished_at").isNotNull())


def last_batches(offset_log: DataFrame) -> DataFrame:
    """Return the row with the highest batch number for each consumer."""
    value_cols = [name for name in offset_log.columns if name != "consumer_id"]
    latest = F.max_by(F.struct(*value_cols), "batch_no").alias("last")
    return offset_log.groupBy("consumer_id").agg(latest).select("consumer_id", "last.*")


def last_finished(offset_log: DataFrame) -> DataFrame:
    """Return the ``batch_no`` of each consumer's latest finished batch."""
    return (
        get_finished_batches(offset_log)
        .groupBy("consumer_id")
        .agg(F.max("batch_no").alias("batch_no"))
    )


def get_checkpoints(offset_log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the checkpointed position for each consumer and shard.

    A consumer whose latest finished batch has no entries gets one row with a null ``shard_id``.
    """
    commits = commits.select(*ENTRY_KEY, "attempt", *POSITION)
    latest = last_finished(offset_log)
    return latest.join(
        entries(commits.join(latest, CONSUMER_BATCH, "semi")), CONSUMER_BATCH, "left"
    )


def is_missing_commits() -> Column:
    """Return whether a :func:`get_checkpoints` row represents a finished batch without entries."""
    return F.isnull("shard_id")


def missing_commits(checkpoint: DataFrame) -> DataFrame:
    """Return an error finding for each consumer whose latest finished batch has no commits."""
    message = F.format_string("batch %d finished but left no end positions", "batch_no")
    return findings.build_findings(
        checkpoint.where(is_missing_commits()), "missing_commits", message
    )


def get_planned_reads(offset_log: DataFrame) -> DataFrame:
    """Return the reads in each consumer's latest planned batch, indexed in shard order."""
    batches = with_parsed_offset(last_batches(offset_log), F.col("offset_json"))
    reads = F.posexplode(active_positions(F.col("offset"))).alias("read_index", "read")
    return batches.select(*CONSUMER_BATCH, reads).select(
        "consumer_id",
        "read.shard_id",
        "batch_no",
        "read_index",
        "read.iterator_type",
        "read.iterator_position",
    )


def get_replayable_batches(offset_log: DataFrame) -> DataFrame:
    """Return the batches that have valid offset JSON, with their parsed ``positions``."""
    parsed = with_parsed_offset(offset_log, F.col("offset_json")).where(
        F.isnotnull("offset")
    )
    return parsed.select(*CONSUMER_BATCH, "finished_at", "offset.positions")


def reconstruct_reads(
    batches: DataFrame, commits: DataFrame, consumers: DataFrame
) -> DataFrame:
    """Return the per-shard read ranges (start to ``last_key``) for :func:`get_replayable_batches` rows."""
    iterator_type = F.col("iterator_type")
    last_key = F.when(iterator_type == SHARD_END, _MAX_SORT_KEY).when(
        iterator_type == AFTER_SEQUENCE_NUMBER, to_sort_key("iterator_position")
    )
    end_positions = entries(
        commits.select(*ENTRY_KEY, "attempt", last_key.alias("last_key"))
    )
    return (
        batches.join(consumers.select("consumer_id", "stream_name"), "consumer_id")
        .select(*CONSUMER_BATCH, "stream_name", F.inline("positions"))
        .join(end_positions.where(F.col("last_key").isNotNull()), ENTRY_KEY)
    )


def build_recovery_plans(
    consumers: DataFrame, offset_log: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return each consumer's recovery action, next batch number and active shard count."""
    latest = with_parsed_offset(last_batches(offset_log), F.col("offset_json"))
    committed = (
        get_checkpoints(offset_log, commits)
        .where(~is_missing_commits())
        .groupBy(CONSUMER_BATCH)
        .agg(F.count_if(is_active()).alias("committed_active"))
    )

    def build_plan(action: str, next_batch_no=None, active_shards=None):
        return F.struct(
            F.lit(action).alias("action"),
            F.lit(next_batch_no).cast("long").alias("next_batch_no"),
            F.lit(active_shards).cast("long").alias("active_shards"),
        )

    batch_no = F.col("batch_no")
    offset = F.col("offset")
    active_count = F.col("committed_active")
    recovery_plan = (
        F.when(has_invalid_start(), build_plan("fail_bad_start"))
        .when(batch_no.isNull(), build_plan("fresh", 0))
        .when(offset.isNull(), build_plan("fail_bad_offset"))
        .when(
            F.isnull("finished_at"),
            build_plan("replay", batch_no, F.size(active_positions(offset))),
        )
        .when(active_count.isNull(), build_plan("fail_missing_commits"))
        .otherwise(build_plan("continue", batch_no + 1, active_count))
    )
    return (
        with_parsed_start(consumers)
        .join(latest, "consumer_id", "left")
        .join(committed, CONSUMER_BATCH, "left")
        .select("consumer_id", recovery_plan.alias("plan"))
        .select("consumer_id", "plan.*")
    )


def audit_commit_log(offset_log: DataFrame, commits: DataFrame) -> DataFrame:
    """Report possible skipped or duplicated records, one row per consumer, batch, shard and finding."""
    # Each commit is both the end of its batch and the expected start of the next, so a single
    # aggregation aligns the start, end and previous end positions for each batch and shard.
    commit = F.struct("attempt", row_position().alias("at"))
    ends = commits.select(*ENTRY_KEY, commit.alias("end"))
    previous_ends = ends.withColumn("batch_no", F.col("batch_no") + 1).toDF(
        *ENTRY_KEY, "previous"
    )
    starts = parse_start_positions(offset_log).select(
        *ENTRY_KEY, "is_valid", "finished_at", row_position().alias("start")
    )
    aligned = (
        starts.unionByName(ends, allowMissingColumns=True)
        .unionByName(previous_ends, allowMissingColumns=True)
        .groupBy(ENTRY_KEY)
        .agg(
            *(
                F.max(n).alias(n)
                for n in ("start", "end", "previous", "is_valid", "finished_at")
            )
        )
    )
    start = F.col("start")
    end = F.col("end.at")
    previous_end = F.col("previous.at")
    checks = {
        "moved_back": (end["iterator_type"] == AFTER_SEQUENCE_NUMBER)
        & (previous_end["iterator_type"] == AFTER_SEQUENCE_NUMBER)
        & (
            to_sort_key(end["iterator_position"])
            < to_sort_key(previous_end["iterator_position"])
        ),
        "start_mismatch": start != previous_end,
        "missing_entry": F.isnotnull("finished_at")
        & (start["iterator_type"] != SHARD_END)
        & end.isNull(),
        "bad_offset": ~F.col("is_valid"),
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return aligned.select(*ENTRY_KEY, F.explode(violations).alias("finding"))
