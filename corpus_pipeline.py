"""From raw documents to packed training sequences, one table after the other.

Each stage takes the documents that the stage before it kept and returns documents with the same
columns; the last one returns the packing plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.llm.mixing import take_mix
from keyflow.llm.near_dedup import keep_one_of_each
from keyflow.llm.packing import pack_documents
from keyflow.llm.quality import keep_good_documents
from keyflow.llm.secret_scan import mask_secrets
from keyflow.llm.tables import read_table
from keyflow.session import stage

STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("source mix", take_mix),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to ``documents`` in ``sf_dir``, each on the written table of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
