"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braidlog.llm import jobs
from braidlog.llm.cover_dedup import remove_repeated_passages
from braidlog.llm.divergence import evaluate_quality, build_language_references
from braidlog.llm.frames import isolate_columns, short_lived_shuffles, unnest_row
from braidlog.llm.grading import with_grades
from braidlog.llm.jaccard_join import drop_near_duplicates
from braidlog.sources.scratch import staged_folder, staging_scope


def keep_well_graded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or toxic documents using a classifier trained on labels in ``sf_dir``."""
    model = jobs.train_quality_model(spark, sf_dir)
    return unnest_row(
        with_grades(isolate_columns(docs, "text"), model, jobs.CLEAN).where("kept")
    )


def keep_usual_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language."""
    scored = evaluate_quality(
        isolate_columns(docs, "doc_id", "text", "lang"), build_language_references(docs)
    )
    return unnest_row(scored.where("kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, and deduplicate repeated rows."""
    return drop_near_duplicates(docs, words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents with all words removed.

    If the ``n_chars`` column is present, it is recomputed for modified documents.
    """
    deduped = remove_repeated_passages(
        isolate_columns(docs, "doc_id", "text"), window=13
    )
    is_unchanged = F.col("n_removed") == 0
    updates = {"text": F.col("text")}
    if dtype := dict(docs.dtypes).get("n_chars"):
        length = F.length("text").cast(dtype)
        updates["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            length
        )
    return unnest_row(
        deduped.where(is_unchanged | (F.col("n_removed") < F.col("n_words"))), **updates
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return jobs.build_packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_well_graded),
    ("quality_rules", keep_usual_prose),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint folder."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage_fn in STAGES:
        with staged_folder(spark) as folder, staging_scope(), short_lived_shuffles(
            spark
        ):
            docs = folder.write(stage_fn(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs
