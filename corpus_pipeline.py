"""Convert raw documents to token IDs for training: filter, deduplicate, mix and encode.

Each stage is a function (spark, docs, data_dir) -> DataFrame. Its output is written as Parquet and
read back by the next stage, so a failure loses at most one stage of work. All stages except the
last preserve their input columns.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm import plans
from tagtide.llm.bpe import BpeCodec
from tagtide.llm.fertility import evaluate_fertility
from tagtide.llm.frames import filter_kept_rows
from tagtide.llm.mixing import plan_mix
from tagtide.llm.near_duplicates import drop_near_duplicates
from tagtide.llm.quality_ranking import rank_quality
from tagtide.llm.vocabulary import tokenizer_file
from tagtide.scratch import create_scratch_folder, scratch_scope
from tagtide.session import build_session
from tagtide.sources import files


def keep_well_ranked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranking model trained on the labels in `data_dir`."""
    model = plans.quality_model(spark, data_dir)
    return filter_kept_rows(
        docs, lambda df: rank_quality(df, model, pass_mark=plans.QUALITY_PASS_MARK)
    )


def keep_by_fertility(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or have atypical token fertility for their language."""
    return filter_kept_rows(
        docs, lambda df: evaluate_fertility(df, plans.fertility_vocabularies())
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates (at least 80% overlap in five-word shingles), keeping the first of each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its target weight."""
    return plan_mix(docs, plans.SOURCE_WEIGHTS, max_rate=plans.MAX_REPEATS).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with its token IDs and a SHA-256 of the decoded text so readers can verify them."""
    codec = BpeCodec.compile(docs, tokenizer_file(plans.TRAINING_VOCABULARY))
    encoded_df = codec.encode(
        docs, keep=[name for name in docs.columns if name != "text"], decoded=True
    )
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded_text", 256)).drop(
        "decoded_text"
    )


STAGES = [
    ("quality_classifier", keep_well_ranked),
    ("quality_rules", keep_by_fertility),
    ("near_dedup", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `data_dir` and return the final stage's output.

    Each stage writes to its own subdirectory of `output_dir` (a scratch directory by default). A rerun with
    the same `output_dir` resumes after the last completed stage, or raises ValueError if `data_dir` differs.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    _claim_output_dir(spark, output_dir, data_dir)
    docs = plans.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        marker_path = f"{output_dir}/{name}/finished.json"
        if not files.exists(spark, marker_path):
            attempt_id = uuid.uuid4().hex
            with scratch_scope():
                stage(spark, docs, data_dir).write.parquet(
                    f"{output_dir}/{name}/{attempt_id}"
                )
            files.create_json(spark, marker_path, attempt_id)
        docs = spark.read.parquet(
            f"{output_dir}/{name}/{files.read_json(spark, marker_path)}"
        )
    return docs


def _claim_output_dir(spark: SparkSession, output_dir: str, data_dir: str) -> None:
    """Record or verify the input path for `output_dir`, so stage outputs are never reused for another corpus."""
    marker_path = f"{output_dir}/origin.json"
    input_path = files.qualify_path(spark, str(data_dir))
    if not files.exists(spark, marker_path):
        files.create_json(spark, marker_path, input_path)
    elif (recorded_path := files.read_json(spark, marker_path)) != input_path:
        raise ValueError(
            f"{output_dir} holds the stages of {recorded_path}; use a new folder for {input_path}"
        )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="gets one folder for each stage")
    args = parser.parse_args()
    encoded_df = run(build_session("corpus pipeline"), args.data_dir, args.output_dir)
    encoded_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
