"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT [--resume]

DATA_DIR contains `documents.parquet` and `labels.parquet`. Each stage writes its result as Parquet
to its own directory under OUTPUT, which the next stage reads. A stage's intermediate tables are
released before the next stage starts.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from earshot.llm import stages
from earshot.llm.corpus import read_documents
from earshot.session import start_session
from earshot.storage.files import Folder, escape_glob
from earshot.storage.scratch import resolve_output_location, scratch_scope

STAGES = [
    ("quality_rules", stages.keep_good_quality),
    ("language_id", stages.keep_known_languages),
    ("exact_dedup", stages.keep_one_exact_copy),
    ("simhash_near_dedup", stages.keep_one_near_copy),
    ("best_fit_packing", stages.pack_for_training),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed document chunks.

    If `output` is omitted, results are written to scratch space. With `resume`, an interrupted run
    over the same documents restarts at its first incomplete stage. Existing files are never
    overwritten: a stage with a non-empty output directory raises `FileExistsError` before it runs.
    """
    output_root = resolve_output_location(spark, output)
    docs = read_documents(spark, sf_dir)
    skip_stage = resume
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = Folder(spark, f"{output_root}/{stage_number}_{name}")
        skip_stage = skip_stage and stage_dir.has("_SUCCESS")
        if not skip_stage:
            if stage_dir.count("*"):
                raise FileExistsError(
                    f"{stage_dir.location} holds files of an earlier run"
                )
            with scratch_scope():
                # Use append mode because a failed write leaves an empty directory behind.
                stage(spark, docs, sf_dir).write.mode("append").parquet(
                    stage_dir.location
                )
        docs = spark.read.parquet(escape_glob(stage_dir.location))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    args = parser.parse_args()
    packed_df = run(start_session(), args.data_dir, args.output, args.resume)
    packed_df.selectExpr(
        "count_if(piece = 0) AS documents",
        "sum(length) AS tokens",
        "max(sequence_id) + 1 AS sequences",
    ).show()


if __name__ == "__main__":
    main()
