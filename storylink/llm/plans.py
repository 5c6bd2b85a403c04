"""Plans that run each operator on a corpus, exposed as functions of ``(spark, corpus_dir)``.

A corpus is a directory of Parquet tables: ``documents`` (doc_id, text, source and any others),
``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). A plan
returns one summary row per document, with digests in place of the operator's texts and arrays.
"""

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylink.llm import curriculum, toxicity
from storylink.llm.columns import doc_id, in_fold
from storylink.llm.decontamination import find_contamination
from storylink.llm.exact_dedup import read_duplicate_groups, start_exact_dedup
from storylink.llm.jaccard_join import near_duplicate_groups
from storylink.llm.language_model import train_language_model
from storylink.llm.licences import scan_licences
from storylink.llm.shingles import Shingling
from storylink.llm.style_tree import extract_main_text
from storylink.llm.suffix_index import remove_repeats
from storylink.llm.token_files import read_token_files, write_token_files
from storylink.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
# Source weights average 1, 2 and 3. The mix shifts towards high-weight sources during training.
SCHEDULES = ((1.5, 1.0, 0.5), (2.0,), (2.5, 3.0, 3.5))
# Held-out split for each model, as (fold index, number of folds).
_TOXICITY_HELD_OUT = (2, 4)
_LANGUAGE_MODEL_HELD_OUT = (0, 10)


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def build_toxicity_model(docs_df: DataFrame, corpus_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the 25% held-out fold."""
    labels_df = read_table(docs_df.sparkSession, corpus_dir, "labels")
    return toxicity.train_toxicity_model(
        docs_df, labels_df.filter(~in_fold(*_TOXICITY_HELD_OUT))
    )


def mixing_plan(docs_df: DataFrame) -> DataFrame:
    """Plan a curriculum with the input's word count, assigning sources ``SCHEDULES`` round-robin."""
    return curriculum.plan_curriculum(
        docs_df, curriculum.assign_schedules_round_robin(docs_df, SCHEDULES)
    )


def export_tokens(
    docs_df: DataFrame, target: str, keep_order: bool, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and return their index. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs_df, target, tokenizer_file, END_ID, keep_order)
    tokens_df = read_token_files(docs_df.sparkSession, target)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def licence_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(read_table(spark, corpus_dir)).select(
        "doc_id",
        "licence",
        "dice",
        F.get("matches", 0)["first_word"].alias("first_word"),
        F.array_join(F.sort_array("matches.licence"), ",").alias("all_licences"),
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return near_duplicate_groups(
        read_table(spark, corpus_dir), Shingling(3, Fraction(9, 10))
    )


def token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write token files in ``doc_id`` order and return each document's offset and checksum."""
    return export_tokens(
        read_table(spark, corpus_dir),
        new_scratch_path(spark, "tokens"),
        keep_order=False,
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    docs_df = read_table(spark, corpus_dir)
    scored_df = docs_df.select(
        doc_id(),
        in_fold(*_TOXICITY_HELD_OUT).alias("held_out"),
        build_toxicity_model(docs_df, corpus_dir).score().alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the curriculum."""
    sampled_df = mixing_plan(read_table(spark, corpus_dir)).select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.get("positions", 0).alias("first_position"),
    )
    return sampled_df.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 200 bytes and summarise the remaining text."""
    return remove_repeats(read_table(spark, corpus_dir)).select(
        "doc_id",
        F.col("n_bytes").cast("long"),
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run streaming exact deduplication and map each document to its retained copy."""
    target = new_scratch_path(spark, "verdicts")
    checkpoint = new_scratch_path(spark, "dedup-state")
    source = f"{corpus_dir}/documents.parquet"
    start_exact_dedup(spark, source, target, checkpoint).awaitTermination()
    return read_duplicate_groups(spark, target).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted_df = extract_main_text(read_table(spark, corpus_dir, "pages"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words in each document covered by 10-grams shared with a benchmark item."""
    docs_df = read_table(spark, corpus_dir)
    benchmark_df = read_table(spark, corpus_dir, "benchmark")
    return find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a bigram model and unigram baseline trained on 90% of them."""
    docs_df = read_table(spark, corpus_dir)
    is_held_out = in_fold(*_LANGUAGE_MODEL_HELD_OUT)
    model = train_language_model(docs_df.filter(~is_held_out))
    return model.score(docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_training_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
