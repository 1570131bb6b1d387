"""Migration from legacy checkpoints that store one commit file per batch and shard."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from braidlog.functions.positions import SHARD_END, build_position, row_position
from braidlog.operators import commit_log, offsets, reconcile
from braidlog.operators.checkpoint_folders import SHARD_COMMITS_DIR
from braidlog.operators.columns import with_position
from braidlog.schemas import POSITION, SHARD
from braidlog.sources import checkpoint_files
from braidlog.sources.folder import Folder
from braidlog.sources.log import Log
from braidlog.sources.scratch import staging_scope
from braidlog.streaming.start import StartingPosition

_CONSUMER_ID = 0


def needs_migration(checkpoint: Folder) -> bool:
    """Return whether the checkpoint contains legacy shard commit files."""
    return (checkpoint / SHARD_COMMITS_DIR).exists()


def get_resume_position(
    checkpoint: Folder,
    log: Log,
    stream_name: str,
    start: StartingPosition,
    fail_on_data_loss: bool,
) -> StartingPosition:
    """Return the position after the checkpoint's last completed batch; new shards use ``start``."""
    with staging_scope():
        offset_log, commits = checkpoint_files.read_logs(checkpoint, _CONSUMER_ID)
        if not (last_batch := commit_log.last_finished(offset_log).first()):
            return start
        literal_cols = {
            "consumer_id": F.lit(_CONSUMER_ID),
            "batch_no": F.lit(last_batch.batch_no),
            "stream_name": F.lit(stream_name),
        }
        end_positions = commit_log.get_batch_entries(
            commits, _CONSUMER_ID, last_batch.batch_no
        )
        end_positions = end_positions.withColumns(literal_cols)
        if log.has_listing():
            listing = log.listing().where(F.col("stream_name") == stream_name)
            reconcile.check_data_loss(end_positions, listing, fail_on_data_loss)
            end_positions = _fill_missing_shard_positions(
                end_positions, start.with_position(listing.withColumns(literal_cols))
            )
        offset_df = offsets.serialize_offsets(
            end_positions.withColumns(literal_cols)
        ).agg(F.max("offset_json"))
        return replace(
            start,
            offset_text=offset_df.first()[0],
            first_batch_no=last_batch.batch_no + 1,
        )


def _fill_missing_shard_positions(
    end_positions: DataFrame, shards: DataFrame
) -> DataFrame:
    """Return a position for every listed shard; previously finished shards have no commit entry."""
    active = reconcile.next_positions(shards, end_positions).select(
        *SHARD, row_position().alias("next")
    )
    all_shards = shards.select(SHARD).join(active, SHARD, "left")
    positions = with_position(all_shards, F.coalesce("next", build_position(SHARD_END)))
    return positions.select(*SHARD, *POSITION)
