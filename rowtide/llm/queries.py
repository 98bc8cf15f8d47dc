"""Queries that run the operators on a corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import (
    decontamination,
    hard_negatives,
    language,
    licenses,
    mixing,
    ngram_lm,
    periodic_runs,
    preferences,
    quality_rules,
    secret_scan,
    simhash,
    toxicity,
    url_filter,
)
from rowtide.llm.corpus import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    create_literal_df,
    in_fold,
    word_count,
)
from rowtide.sources.scratch import materialize

# URL rules as (action, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Source weights cycle through 5, 2 and 1. The total budget is 1.5 times the corpus size.
MIX = {"weights": mixing.cyclic_weights((5, 2, 1)), "budget": 1.5, "max_epochs": 2}


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(DOCUMENTS.load(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = DOCUMENTS.load(spark, data_dir).withColumn("held_out", in_fold(4, 2))
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the URL rules, falling back to the hosts that
    its host links to or copies from."""
    rules = create_literal_df(spark, URL_RULES, "action", "host", "path")
    return url_filter.classify_urls(PAGES.load(spark, data_dir), rules)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base check and learned quality rules."""
    docs = DOCUMENTS.load(spark, data_dir)
    rules = quality_rules.fit_quality_rules(docs, LABELS.load(spark, data_dir))
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_rules.evaluate_quality(docs, rules).select(
        "doc_id", *stat_columns, "base_failed", "kept", "rule"
    )


def preference_examples(spark: SparkSession, chosen: str, rejected: str) -> DataFrame:
    """Build a prompt and two masked completions per conversation from two Parquet tables of turns."""
    return preferences.format_preferences(
        CONVERSATIONS.read(spark, chosen), CONVERSATIONS.read(spark, rejected)
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a seventh of the documents from training."""
    scored = ngram_lm.score_texts(
        DOCUMENTS.load(spark, data_dir), learn_from=~in_fold(7, 2)
    )
    metric_columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scored.select(
        "doc_id", (~F.col("trained")).alias("held_out"), *metric_columns
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats."""
    # Materialize because ranking reads its input twice and only needs the sizes.
    sizes = materialize(
        DOCUMENTS.load(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    mix_plan = mixing.plan_mix(sizes, size=F.col("size"), **MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def file_licenses(
    spark: SparkSession, files: str, license_texts: str | None = None
) -> DataFrame:
    """Detect the license of each file in a Parquet table with doc_id, path and text columns.

    ``license_texts`` is a directory of full license texts, each named after its identifier.
    """
    full_texts = (
        None
        if license_texts is None
        else licenses.read_license_texts(spark, license_texts)
    )
    return licenses.scan_licenses(spark.read.parquet(files), full_texts=full_texts)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps benchmark items, which items match, and where."""
    contamination = decontamination.find_contamination(
        DOCUMENTS.load(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = DOCUMENTS.load(spark, data_dir)
    held_out = in_fold(3, 1)
    model = toxicity.fit_toxicity_model(
        docs, LABELS.load(spark, data_dir).filter(~held_out)
    )
    predicted = (
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    scored = toxicity.score_toxicity(docs, model).withColumn(
        "n_passages", F.size("passages")
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_passages"
    )


def training_triples(embeddings: DataFrame, anchor_every: int = 50) -> DataFrame:
    """Mine hard negatives from all rows for the anchors whose id is divisible by ``anchor_every``."""
    return hard_negatives.mine_hard_negatives(
        embeddings, F.col("vec_id") % anchor_every == 0
    )


def embedding_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anchors with their positives and hard negatives for training a retrieval model."""
    return training_triples(EMBEDDINGS.load(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full credential match spans, with counts and a digest for the generic rules."""
    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def serialize_spans(secrets: Column) -> Column:
        fields = ("kind", "start_char", "end_char")
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", *(secret[name] for name in fields)),
            ),
            ",",
        )

    return secret_scan.find_secrets(
        DOCUMENTS.load(spark, data_dir), with_context=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def repetition_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, longest run, and digests of its runs and collapsed text."""

    def to_sortable_run(run: Column) -> Column:
        start = run["start_word"].alias("start")
        length = run["end_word"] - run["start_word"]
        return F.struct(
            (-length).alias("shortness"),
            start,
            run["period"].alias("period"),
            length.alias("length"),
        )

    runs_df = periodic_runs.find_periodic_runs(docs).withColumn(
        "runs", F.transform("runs", to_sortable_run)
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    single_spaced = F.trim(
        F.regexp_replace("collapsed", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return runs_df.withColumn("longest", F.array_min("runs")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"longest.{name}") for name in ("start", "length", "period")),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce(single_spaced, F.lit("")), 256).alias("collapsed_sha256"),
    )


def document_repetitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periodic repetitions in each document."""
    return repetition_report(DOCUMENTS.load(spark, data_dir))
