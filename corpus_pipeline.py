"""Five-stage pipeline that turns raw documents into token files for training.

Each stage takes the previous stage's output and the corpus directory, which holds ``labels`` and
``benchmark``. Null ids, texts and sources, duplicate rows and extra columns are handled as
documented by each ``storylink.llm`` operator. Empty input produces no tokens.
"""

from pyspark.sql import DataFrame, SparkSession

from storylink.llm import plans
from storylink.llm.curriculum import training_order
from storylink.llm.decontamination import drop_contaminated
from storylink.llm.jaccard_join import drop_near_duplicates
from storylink.llm.toxicity import drop_toxic
from storylink.scratch import Workspace, new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the corpus's labelled documents.

    Null and empty texts get the classifier's lowest score.
    """
    return drop_toxic(
        docs, plans.build_toxicity_model(plans.read_table(spark, sf_dir), sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Texts without words are never clustered and are all kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, plans.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled up to three times per the mixing plan.

    Texts without words contribute nothing to the mix and are excluded.
    """
    return training_order(plans.mixing_plan(docs)).select("doc.*")


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the token ids of all rows in stored order and return each row's output position."""
    return plans.export_tokens(
        docs, target or new_scratch_path(spark, "tokens"), keep_order=True
    )


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the pipeline on the corpus's documents, materializing the output between stages.

    Token files are written to the new directory ``target``, which defaults to a path under the
    shared scratch directory.
    """
    *transform_stages, (_, export) = PIPELINE_STAGES
    docs = plans.read_table(spark, sf_dir)
    previous_outputs = []
    with Workspace(spark, "stage") as workspace:
        for _, stage in transform_stages:
            docs = workspace.hold(stage(spark, docs, sf_dir))
            workspace.release(*previous_outputs)
            previous_outputs = [docs]
        return export(spark, docs, sf_dir, target)
