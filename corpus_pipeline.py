"""Corpus pipeline: quality filtering, deduplication, decontamination, PII masking and BPE."""

from pyspark.sql import DataFrame, SparkSession

from loanrisk.llm import stages
from loanrisk.llm.plans import read_table
from loanrisk.llm.tables import materialize

PIPELINE_STAGES = [
    ("quality", stages.filter_by_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_benchmark_leaks),
    ("personal_data", stages.mask_personal_data),
    ("bpe", stages.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. ``sf_dir`` must also contain ``labels`` and ``benchmark``.

    Each stage is materialized as Parquet under ``spark.checkpoint.dir`` and read back by the next,
    so losing an executor never recomputes an earlier stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
