"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the table directory. Stages
preserve all input columns, including extra ones, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from dockflow.llm.decontamination import drop_contaminated
from dockflow.llm.jaccard_join import deduplicate_by_jaccard
from dockflow.llm.mixing import add_mix_order
from dockflow.llm.quality_rules import filter_by_quality_rules
from dockflow.llm.queries import SHARDS, read_corpus
from dockflow.llm.sharding import assign_hilbert_shards, stored_size
from dockflow.reporting import report
from dockflow.storage.scratch import scratch_scope, create_scratch_folder
from dockflow.storage.tables import Table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those outside their language's perplexity range.

    A null language forms its own group. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality_rules(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates.

    Identical rows count as duplicates, as do all null and empty texts. Null ids sort last.
    """
    return deduplicate_by_jaccard(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or all of a shorter item.

    Null and empty texts never match. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's ``position`` in the training stream and an ``in_mix`` flag.

    Rows in the mix come first and match the target weights. Excess rows from oversized sources
    follow, so none are dropped. Null counts as a source, and each duplicate gets its own position.
    """
    return add_mix_order(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``curve``, ``shard`` and ``slot`` columns, balancing shards by size in bytes.

    Stream position is a dimension of the Hilbert curve, so reading all or part of the mix benefits
    from file skipping, as does filtering on language or source. Nulls sort first in each dimension.
    """
    mix_dimensions = ["position"] if "in_mix" in docs.columns else []
    dimensions = [*mix_dimensions, "lang", "source", stored_size()]
    return assign_hilbert_shards(docs, SHARDS, dimensions, weight=stored_size())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result and freeing intermediate data."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage_table = Table(spark, create_scratch_folder(spark, name))
        with scratch_scope():
            docs = stage_table.replace(stage(spark, docs, sf_dir)).read()
        report("corpus stage", stage=name, rows=stage_table.rows_written)
    return docs
