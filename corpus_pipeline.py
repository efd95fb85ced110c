"""A training corpus from raw documents, stage by stage.

Each stage works on all documents that the one before it kept.  Its result is written to
the shared folder and read again, so a lost executor costs one stage at most.

1. language: documents without a recognisable language go;
2. near duplicates: one document of each group stays;
3. repeated passages: long passages that earlier documents hold are cut out;
4. mixture: documents are repeated until the sources have their target weights;
5. tokens: the texts become ids of a byte-level BPE vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.llm import stages
from stratus.llm.jobs import table
from stratus.session import materialize, new_run_dir

STAGES = [
    ("language", stages.keep_known_languages),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("repeated_passages", stages.cut_repeated_passages),
    ("mixture", stages.mix_sources),
    ("tokens", stages.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages."""
    docs, path = table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{path}/{name}")
    return docs
