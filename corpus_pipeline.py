"""Corpus pipeline from raw documents to token IDs: quality filter, deduplicate, mix, tokenize."""

from pyspark.sql import DataFrame, SparkSession

from logweir.llm import plans
from logweir.llm.frames import materialize, scratch
from logweir.sources.tables import read_table

STAGES = [
    ("quality", plans.filter_by_quality),
    ("near_duplicates", plans.deduplicate),
    ("mixing", plans.mix_languages),
    ("tokens", plans.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing Parquet between stages.

    Only the final stage's output is retained, under ``spark.checkpoint.dir``.
    """
    *intermediate_stages, (_, final_stage) = STAGES
    documents = read_table(spark, sf_dir, "documents")
    with scratch(spark) as save:
        for name, stage in intermediate_stages:
            documents = save(stage(spark, documents, sf_dir), name)
        return materialize(final_stage(spark, documents, sf_dir))
