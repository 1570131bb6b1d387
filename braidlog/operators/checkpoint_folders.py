"""Parse, build and repair query checkpoint folders that store one small file per batch and shard.

    offsets/<batch>                             version, settings, and the batch plan as offset JSON
    commits/<batch>                             commit marker, written when the batch finishes
    sources/0/shard-commit/<batch>/<shard id>   a *shard commit*: the end position, as JSON

``files`` has one row per file, with ``consumer_id``, the folder-relative ``path`` and ``content``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from braidlog.functions.positions import normalize_position
from braidlog.functions.strict_json import parse_json_fields
from braidlog.operators import offsets
from braidlog.operators.columns import evaluate_once, with_position
from braidlog.operators.lookup import lookup_join
from braidlog.schemas import CONSUMER_BATCH, POSITION
from braidlog.sources.scratch import stage

OFFSETS_DIR = "offsets"
COMMITS_DIR = "commits"
SHARD_COMMITS_DIR = "sources/0/shard-commit"

_NUMBER_PATTERN = "(0|[1-9][0-9]*)"
_BATCH_FILE_PATTERN = rf"\A({OFFSETS_DIR}|{COMMITS_DIR})/{_NUMBER_PATTERN}\z"
_SHARD_COMMIT_FILE_PATTERN = (
    rf"\A({SHARD_COMMITS_DIR})/{_NUMBER_PATTERN}/([^/.][^/]*)\z"
)
_HEADER = "v1\n{}"


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``log``, ``batch_no`` and ``shard_id`` parsed from each path; null for non-batch files."""

    def extract_group(group_index: int, *patterns: str) -> Column:
        matches = (
            F.regexp_extract("path", pattern, group_index) for pattern in patterns
        )
        return F.nullif(F.concat(*matches), F.lit(""))

    return files.withColumns(
        {
            "log": extract_group(1, _BATCH_FILE_PATTERN, _SHARD_COMMIT_FILE_PATTERN),
            "batch_no": extract_group(
                2, _BATCH_FILE_PATTERN, _SHARD_COMMIT_FILE_PATTERN
            ).try_cast("long"),
            "shard_id": extract_group(3, _SHARD_COMMIT_FILE_PATTERN),
        }
    )


def last_batches(files: DataFrame) -> DataFrame:
    """Return each folder's latest planned ``batch_no`` and ``is_committed`` flag, using only paths."""
    batches = _batches(classify_files(files))
    latest = F.max(F.struct("batch_no", "is_committed")).alias("last")
    return batches.groupBy("consumer_id").agg(latest).select("consumer_id", "last.*")


def restore_logs(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build an offset log and a commit log with the resume positions of each folder's query.

    A query resumes from the end of its latest batch if committed, and otherwise from its start.
    The batch number is never reused, so resuming never modifies an existing file. Only the latest
    batch's contents are parsed. A corrupt batch yields no entries, which marks its consumer as
    missing commits; omitting just one shard would silently restart that shard.
    """
    latest = stage(last_batches(files))
    latest_files = stage(
        lookup_join(classify_files(files), latest, CONSUMER_BATCH, spread_by=["path"])
    )
    plans = _parse_offset_files(latest_files)
    shard_commits = _parse_shard_commit_files(latest_files.where("is_committed"))
    entry_cols = [*CONSUMER_BATCH, "shard_id", *POSITION]
    uncommitted = plans.where(~F.col("is_committed"))
    resume_positions = (
        shard_commits.join(
            shard_commits.where(~F.col("is_readable")).select("consumer_id"),
            "consumer_id",
            "anti",
        )
        .join(plans.select("consumer_id"), "consumer_id", "semi")
        .select(entry_cols)
        .unionByName(uncommitted.select(*CONSUMER_BATCH, F.inline("offset.positions")))
    )
    now = F.current_timestamp()
    placeholders = {
        "offset_json": F.lit(None).cast("string"),
        "planned_at": now,
        "finished_at": now,
    }
    return (
        latest.select(CONSUMER_BATCH).withColumns(placeholders),
        resume_positions.withColumns({"attempt": F.lit(0), "written_at": now}),
    )


def build_batch_files(batch_offsets: DataFrame, end_positions: DataFrame) -> DataFrame:
    """Build the checkpoint files for finished batches from their offset JSON and end positions."""

    def to_files(
        df: DataFrame, log_dir: str, content: Column, *path_cols: str
    ) -> DataFrame:
        path = F.concat_ws("/", F.lit(log_dir), "batch_no", *path_cols)
        return df.select("consumer_id", path.alias("path"), content.alias("content"))

    shard_commit = F.struct(
        F.col("shard_id").alias("shardId"),
        F.col("iterator_type").alias("iteratorType"),
        F.col("iterator_position").alias("iteratorPosition"),
    )
    return (
        to_files(
            batch_offsets, OFFSETS_DIR, F.concat_ws("\n", F.lit(_HEADER), "offset_json")
        )
        .union(
            to_files(
                end_positions, SHARD_COMMITS_DIR, F.to_json(shard_commit), "shard_id"
            )
        )
        .union(to_files(batch_offsets, COMMITS_DIR, F.lit(_HEADER)))
        .withColumn("modified_at", F.current_timestamp())
    )


def plan_repairs(files: DataFrame) -> DataFrame:
    """Return the repair ``action`` and resulting ``last_batch_no`` for each folder with a batch.

    A batch is intact if it is committed, its plan is valid, and its shard commits exist, are all
    readable and cover every active shard. A folder is ``ok`` if its latest batch is intact or
    replayable. Otherwise it is ``rolled_back`` to its latest intact batch, or ``beyond_repair``.
    """
    files = classify_files(files)
    expected_shards = offsets.active_positions(F.col("offset"))["shard_id"].alias(
        "wanted"
    )
    plans = _parse_offset_files(files).select(*CONSUMER_BATCH, expected_shards)
    shard_commits = (
        _parse_shard_commit_files(files)
        .groupBy(CONSUMER_BATCH)
        .agg(
            F.collect_list("shard_id").alias("ended"),
            F.bool_and("is_readable").alias("readable"),
        )
    )
    is_complete = F.col("readable") & (F.size(F.array_except("wanted", "ended")) == 0)
    is_intact = F.coalesce(F.col("is_committed") & is_complete, F.lit(False))
    is_usable = is_intact | (~F.col("is_committed") & F.isnotnull("wanted"))
    is_ok = F.max_by(is_usable, "batch_no")
    latest_intact = F.max(F.when(is_intact, F.col("batch_no")))
    action = F.when(is_ok, "ok").when(latest_intact.isNotNull(), "rolled_back")
    return (
        _batches(files)
        .join(plans, CONSUMER_BATCH, "left")
        .join(shard_commits, CONSUMER_BATCH, "left")
        .groupBy("consumer_id")
        .agg(
            action.otherwise("beyond_repair").alias("action"),
            F.coalesce(F.when(~is_ok, latest_intact), F.max("batch_no")).alias(
                "last_batch_no"
            ),
        )
    )


def with_removal_flag(files: DataFrame, repair_plan: DataFrame) -> DataFrame:
    """Add the :func:`plan_repairs` columns and flag files of rolled-back batches as ``is_removed``."""
    joined = lookup_join(
        classify_files(files), repair_plan, ["consumer_id"], "left", spread_by=["path"]
    )
    is_rolled_back = (F.col("action") == "rolled_back") & (
        F.col("batch_no") > F.col("last_batch_no")
    )
    return joined.withColumn("is_removed", is_rolled_back).fillna(
        {"action": "ok", "is_removed": False}
    )


def build_repair_report(flagged_files: DataFrame) -> DataFrame:
    """Summarize :func:`with_removal_flag` output per folder: removed paths and retained file count."""
    is_removed = F.col("is_removed")
    return flagged_files.groupBy("consumer_id", "action", "last_batch_no").agg(
        F.sort_array(F.collect_list(F.when(is_removed, F.col("path")))).alias(
            "removed_paths"
        ),
        F.count_if(~is_removed).alias("kept_files"),
    )


def _batches(files: DataFrame) -> DataFrame:
    is_planned, is_committed = (
        F.bool_or(F.col("log") == log_dir) for log_dir in (OFFSETS_DIR, COMMITS_DIR)
    )
    return (
        files.groupBy(CONSUMER_BATCH)
        .agg(is_planned.alias("is_planned"), is_committed.alias("is_committed"))
        .where("is_planned")
    )


def _parse_offset_files(files: DataFrame) -> DataFrame:
    """Parse each offset file's plan into ``offset``, dropping files with an invalid plan."""
    offset_json = F.get(F.split("content", "\n"), 2)
    plans = offsets.with_parsed_offset(
        files.where(F.col("log") == OFFSETS_DIR), offset_json
    )
    return plans.where(F.isnotnull("offset"))


def _parse_shard_commit_files(files: DataFrame) -> DataFrame:
    """Parse the position in each shard commit file. It is valid only if ``is_readable`` is true."""
    fields = dict.fromkeys(("shardId", "iteratorType", "iteratorPosition"), "string")
    shard_commits = files.where(F.col("log") == SHARD_COMMITS_DIR)
    shard_commits = evaluate_once(
        shard_commits, "end", parse_json_fields(F.col("content"), fields)
    )
    parsed_shard_id, *position = (F.col("end")[name] for name in fields)
    is_readable = F.isnotnull("iterator_position") & parsed_shard_id.eqNullSafe(
        F.col("shard_id")
    )
    return with_position(shard_commits, normalize_position(*position)).withColumn(
        "is_readable", is_readable
    )
