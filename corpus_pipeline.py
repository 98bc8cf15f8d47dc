"""Build a training mix: language ID, toxicity filtering, deduplication, decontamination and mixing.

Each stage takes the previous stage's output and the directory containing the corpus, labels and
benchmark. The first four stages only filter rows and leave all columns unchanged. Each documents
how it handles null and empty texts, and all accept empty tables, duplicate rows and null ids.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowtide.llm import decontamination, language, mixing, simhash, toxicity
from rowtide.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, releasing_shuffles
from rowtide.llm.queries import MIX
from rowtide.sources.scratch import run_in_stages


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in ``lang``."""
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts classified as toxic by a model fit on the corpus labels. Null and empty texts are kept."""
    model = toxicity.fit_toxicity_model(
        DOCUMENTS.load(spark, sf_dir), LABELS.load(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts where at least 5% of the words match the benchmark. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the mix, numbering copies in ``copy_no``. Texts without words are dropped."""
    return mixing.mix_sources(docs, **MIX)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage's output is materialized as Parquet and deleted once the next stage has been written.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    with releasing_shuffles(spark):
        return run_in_stages(DOCUMENTS.load(spark, sf_dir), steps)
