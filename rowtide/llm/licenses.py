"""Detect each file's license from its own text, falling back to the nearest ancestor license files.

Passages are matched to templates by cosine similarity of sparse TF-IDF vectors, computed as a join on terms.
Each distinct passage is scored once and each directory is resolved once, however many files share it.
Only DataFrame operations are used, and for non-license files only the extracted passages are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.corpus import create_literal_df
from rowtide.llm.license_passages import (
    FILE,
    QUOTED,
    SENTENCE,
    TAG,
    TITLE,
    VERSION_PATTERN,
    is_license_grant,
    passages,
    words,
)
from rowtide.llm.license_templates import (
    FULL_TEXTS,
    PROPRIETARY,
    DISTINCTIVE_WORDS,
    iter_standard_templates,
)
from rowtide.operators.skew import join_lookup
from rowtide.sources.scratch import materialize, materialize_with_metrics

# Minimum cosine similarity for notices and for full license texts, and minimum margin over the runner-up.
MIN_SIMILARITY = 0.6
MIN_TEXT_SIMILARITY = 0.8
MIN_MARGIN = 0.02
# SPDX value for a license that is present but could not be identified.
UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = r"(?i)(?:\A|/)(?:(?:un)?licen[cs]e|copying)(?:[-._][^/]*)?(?<!\.(?:c|go|h|java|js|py|rs|ts))\z"


def read_license_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of license texts, such as the SPDX list, into ``license`` (the file name) and ``text``."""
    license_id = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt\z", "")
    return spark.read.text(folder, wholetext=True).select(
        license_id.alias("license"), F.col("value").alias("text")
    )


def _with_words(texts: DataFrame) -> DataFrame:
    """Add ``words`` and the keywords among them (``telling``): license names, restrictions and, for notices, versions."""
    versions = F.filter(
        "words", lambda word: ~F.col("is_full") & word.rlike(VERSION_PATTERN)
    )
    keywords = F.array_union(
        F.array_intersect(F.lit(DISTINCTIVE_WORDS), "words"), versions
    )
    return texts.withColumn("words", words(F.col("text"))).withColumn(
        "telling", keywords
    )


def _compute_term_frequencies(texts: DataFrame, *key_columns: str) -> DataFrame:
    """Compute the log-scaled term frequency, ``tf``, of each unigram and bigram."""
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words",
        next_words,
        lambda word, next_word: F.concat(word, F.lit(" "), next_word),
    )
    terms = texts.select(
        *key_columns,
        F.explode(F.concat("words", F.array_compact(bigrams))).alias("term"),
    )
    return terms.groupBy(*key_columns, "term").agg(
        (1 + F.log(F.count(F.lit(1)))).alias("tf")
    )


def _build_template_catalogue(
    notice_templates: DataFrame, full_texts: DataFrame
) -> DataFrame:
    """Return one row per ``template`` with the keywords a match must contain (``needs``) and may contain (``allows``)."""
    notices = notice_templates.select("license", "text", F.lit(False).alias("is_full"))
    # Even the full SPDX license list is only a few megabytes, so a single task can index it without a shuffle.
    templates = notices.union(
        full_texts.select("license", "text", F.lit(True))
    ).coalesce(1)
    templates = _with_words(templates.dropna().distinct())
    identifier_words = words(F.col("license"))
    required_keywords = F.array_union(
        "telling", F.array_intersect(identifier_words, "words")
    )
    license_keywords = F.flatten(
        F.collect_set("telling").over(Window.partitionBy("license", "is_full"))
    )
    return templates.select(
        F.xxhash64("license", "text", "is_full").alias("template"),
        "license",
        "is_full",
        "words",
        F.when(F.col("is_full"), F.array()).otherwise(required_keywords).alias("needs"),
        F.array_union(license_keywords, identifier_words).alias("allows"),
        F.max("is_full").over(Window.partitionBy("license")).alias("has_full_text"),
        F.size(F.collect_set("license").over(Window.partitionBy("is_full"))).alias(
            "licenses"
        ),
    )


def _build_term_index(catalogue: DataFrame) -> DataFrame:
    """Build an inverted index of each ``term``'s ``idf`` across licenses and its L2-normalized weight per template."""
    terms = _compute_term_frequencies(
        catalogue.coalesce(1), "is_full", "licenses", "license", "template"
    )
    doc_frequency = F.size(
        F.collect_set("license").over(Window.partitionBy("is_full", "term"))
    )
    terms_with_idf = terms.withColumn(
        "idf", 1 + F.log((1 + F.col("licenses")) / (1 + doc_frequency))
    )
    weight = F.col("tf") * F.col("idf")
    normalized_weight = weight / F.sqrt(
        F.sum(weight**2).over(Window.partitionBy("template"))
    )
    entries = terms_with_idf.withColumn(
        "entry", F.struct("template", normalized_weight.alias("unit"))
    )
    return entries.groupBy("is_full", "term").agg(
        F.max("idf").alias("idf"), F.collect_list("entry").alias("entries")
    )


def _compute_cosine_similarities(
    passages_df: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute the ``similarity`` of each ``passage`` to each ``template`` of the same kind that shares a term with it.

    Out-of-vocabulary terms, such as author names, get the minimum IDF of 1.
    """
    index, index_metrics = materialize_with_metrics(_build_term_index(catalogue))
    terms = _compute_term_frequencies(passages_df, "passage", "is_full")
    terms = join_lookup(
        terms, index, ["is_full", "term"], "left", count=index_metrics["rows"]
    )
    weighted_terms = terms.withColumn(
        "weight", F.col("tf") * F.coalesce("idf", F.lit(1.0))
    )
    # Aggregate the passage's dot product with itself (its squared norm) under a null template key.
    self_entry = F.struct(
        F.lit(None).cast("long").alias("template"), F.col("weight").alias("unit")
    )
    entries = F.coalesce(F.array_append("entries", self_entry), F.array(self_entry))
    grouped_weights = weighted_terms.select(
        "passage", "weight", F.inline(entries)
    ).groupBy("passage", "template")
    dot_products = grouped_weights.agg(
        F.sum(F.col("weight") * F.col("unit")).alias("dot")
    )
    norm = F.sqrt(
        F.max(F.when(F.isnull("template"), F.col("dot"))).over(
            Window.partitionBy("passage")
        )
    )
    return dot_products.select(
        "passage", "template", F.round(F.col("dot") / norm, 9).alias("similarity")
    ).dropna()


def _matches(
    passages_df: DataFrame,
    catalogue: DataFrame,
    min_similarity: float,
    min_text_similarity: float,
) -> DataFrame:
    """Return the best ``license`` and its ``similarity`` for each ``passage`` with an unambiguous match: one that
    meets the threshold, agrees on name and version, and beats every other such license by ``MIN_MARGIN``.
    """
    catalogue, catalogue_metrics = materialize_with_metrics(catalogue)
    passages_df = materialize(
        _with_words(
            passages_df.withColumn("is_full", F.col("form").isin(FILE, QUOTED))
        ).drop("text")
    )
    similarity = F.col("similarity")
    candidates = _compute_cosine_similarities(passages_df, catalogue).filter(
        similarity > min(min_similarity, min_text_similarity) - MIN_MARGIN
    )
    passage_features = passages_df.select(
        "passage",
        "form",
        "telling",
        F.when(~F.col("is_full"), F.col("words")).alias("words"),
    )
    candidates = candidates.join(passage_features.hint("merge"), "passage")
    compatible = join_lookup(
        candidates, catalogue.drop("words"), "template", count=catalogue_metrics["rows"]
    ).filter(
        F.forall("needs", lambda keyword: F.array_contains("words", keyword))
        & (F.size(F.array_except("telling", "allows")) == 0)
        & ~((F.col("form") == TITLE) & F.col("has_full_text"))
    )
    meets_threshold = (
        similarity
        >= F.when(F.col("is_full"), min_text_similarity).otherwise(min_similarity)
    ).alias("enough")
    ranked = compatible.groupBy("passage").agg(
        F.collect_list(F.struct(similarity, "license", meets_threshold)).alias(
            "matches"
        )
    )
    ranked = ranked.withColumn("best", F.array_max("matches"))
    best = F.col("best")

    def is_competing_match(match: Column) -> Column:
        return (match["license"] != best["license"]) & (
            match["similarity"] > best["similarity"] - MIN_MARGIN
        )

    return (
        ranked.filter(best["enough"] & ~F.exists("matches", is_competing_match))
        .select("passage", "best.*")
        .drop("enough")
    )


def _aggregate_licenses(
    declarations: DataFrame, key: str, *min_columns: str
) -> DataFrame:
    """Collect the ``licenses`` with the lowest ``rank`` per ``key``, along with the minimum of each of ``min_columns``.

    Proprietary notices such as "All rights reserved" have lower priority than any other declaration.
    """
    ranked = declarations.withColumn(
        "rank", F.struct(F.col("license") == PROPRIETARY, "rank")
    )
    licenses = F.sort_array(F.collect_set("license")).alias("licenses")
    by_rank = ranked.groupBy(key, "rank").agg(
        licenses, *(F.min(name).alias(name) for name in min_columns)
    )
    top_ranked = by_rank.groupBy(key).agg(
        F.min_by(F.struct("licenses", *min_columns), "rank").alias("first")
    )
    return top_ranked.select(key, "first.*")


def _detect_declared_licenses(
    scanned: DataFrame, catalogue: DataFrame, *thresholds: float
) -> DataFrame:
    """Return ``licenses`` and ``similarity`` for each ``passages_id`` that declares a license."""
    passages_df = scanned.select("passages_id", F.inline("passages")).distinct()
    passages_df, metrics = materialize_with_metrics(
        passages_df.withColumn("passage", F.xxhash64("form", "text"))
    )
    form, text = F.col("form"), F.col("text")
    matches = materialize(
        _matches(
            passages_df.filter(form != TAG).drop("passages_id").distinct(),
            catalogue,
            *thresholds,
        )
    )
    is_grant = (form == QUOTED) | ((form == SENTENCE) & is_license_grant(text))
    declarations = join_lookup(
        passages_df, matches, "passage", "left", count=metrics["rows"]
    ).select(
        "passages_id",
        F.coalesce(
            "license", F.when(form == TAG, text).when(is_grant, UNRECOGNISED)
        ).alias("license"),
        F.coalesce("similarity", (form == TAG).cast("double")).alias("similarity"),
        F.when(form == FILE, 0).when(form == TITLE, 1).otherwise(2).alias("rank"),
    )
    return _aggregate_licenses(declarations.dropna(), "passages_id", "similarity")


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the licenses each ``directory`` inherits from the nearest license files at or above it, as ``above``."""
    declarations = files.filter("is_license_file").select(
        F.col("directory").alias("ancestor"),
        F.explode("licenses").alias("license"),
        "similarity",
        F.col("path").alias("license_path"),
        F.lit(0).alias("rank"),
    )
    licensed_dirs, metrics = materialize_with_metrics(
        _aggregate_licenses(declarations, "ancestor", "similarity", "license_path")
    )
    parts = F.split("directory", "/")
    ancestors = F.transform(
        parts, lambda _, depth: F.array_join(F.slice(parts, 1, depth + 1), "/")
    )
    dir_ancestors = (
        files.select("directory")
        .distinct()
        .select("directory", F.posexplode(ancestors).alias("depth", "ancestor"))
    )
    nearest = F.max_by(
        F.struct("licenses", "similarity", "license_path"), "depth"
    ).alias("above")
    return (
        join_lookup(dir_ancestors, licensed_dirs, "ancestor", count=metrics["rows"])
        .groupBy("directory")
        .agg(nearest)
    )


def _to_spdx_expression(licenses: Column) -> Column:
    """Combine an array of licenses into a single SPDX expression with AND."""

    def format_operand(operand: Column) -> Column:
        needs_parentheses = (F.size(licenses) > 1) & F.upper(operand).contains(" OR ")
        return F.when(needs_parentheses, F.format_string("(%s)", operand)).otherwise(
            operand
        )

    return F.array_join(F.transform(licenses, format_operand), " AND ")


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    full_texts: DataFrame | None = None,
    *,
    id_column: str = "doc_id",
    path: str = "path",
    text: str = "text",
    min_similarity: float = MIN_SIMILARITY,
    min_text_similarity: float = MIN_TEXT_SIMILARITY,
) -> DataFrame:
    """Return each file's id, ``path``, ``license`` as an SPDX expression, and the origin of that license.

    ``templates`` holds notice templates and ``full_texts`` holds complete licenses. Both have
    ``license`` and ``text`` columns and default to the data in ``license_templates``. A license file
    is first compared in its entirety with the full texts. If none match, its title may identify a
    license that has no full text available. Otherwise it is scanned like any other file: every SPDX
    tag, quoted license and notice in it counts. A grant that matches no template on name and version,
    or is ambiguous between two licenses, counts as NOASSERTION. Multiple licenses are joined with AND,
    as are those from multiple license files in one directory. ``similarity`` is the lowest cosine
    similarity among them.

    Paths are split on ``/`` and should start with the repository name. ``origin`` is one of:

    - ``notice``: the file declares its own license;
    - ``license_file``: the file is a license file, such as LICENSE or COPYING.txt;
    - ``inherited``: the license comes from the nearest directory with license files, and
      ``license_path`` is the first of them by name;
    - null: no license was found, so ``license`` is also null.

    A license file that declares nothing resolves to NOASSERTION and overrides those in parent
    directories. Null or empty text declares no license, and a null path inherits none. Duplicate rows
    are preserved, other columns are ignored, and empty input gives empty output. Texts are never
    split, so each must fit in memory.
    """
    spark = files.sparkSession
    catalogue = _build_template_catalogue(
        (
            create_literal_df(spark, iter_standard_templates(), "license", "text")
            if templates is None
            else templates
        ),
        (
            create_literal_df(spark, FULL_TEXTS, "license", "text")
            if full_texts is None
            else full_texts
        ),
    )
    # Normalize paths to a single leading slash, so the root directory is the empty string.
    normalized_path = F.regexp_replace(F.concat(F.lit("/"), F.col(path)), "/+", "/")
    directory = F.substr(
        normalized_path,
        F.lit(1),
        F.length(normalized_path)
        - F.length(F.substring_index(normalized_path, "/", -1))
        - 1,
    )
    files_with_dirs = files.select(
        id_column,
        path,
        directory,
        F.coalesce(F.col(path).rlike(LICENSE_FILE_PATTERN), F.lit(False)),
        text,
    )
    files_with_dirs = files_with_dirs.toDF(
        "id", "path", "directory", "is_license_file", "text"
    )
    is_license_file = F.col("is_license_file")
    scanned = materialize(
        files_with_dirs.withColumn(
            "passages", passages(F.col("text"), is_license_file)
        ).drop("text")
    )
    scanned = scanned.withColumn("passages_id", F.xxhash64("passages"))
    declared, declared_metrics = materialize_with_metrics(
        _detect_declared_licenses(
            scanned, catalogue, min_similarity, min_text_similarity
        )
    )
    defaults = {"licenses": F.lit([UNRECOGNISED]), "similarity": F.lit(0.0)}
    file_licenses = join_lookup(
        scanned.drop("passages"),
        declared,
        "passages_id",
        "left",
        count=declared_metrics["rows"],
    )
    file_licenses = file_licenses.withColumns(
        {
            name: F.coalesce(name, F.when(is_license_file, defaults[name]))
            for name in defaults
        }
    )
    inherited, inherited_metrics = materialize_with_metrics(
        _resolve_inherited_licenses(file_licenses)
    )

    has_own_license = F.col("licenses").isNotNull()
    origin = (
        F.when(is_license_file, "license_file")
        .when(has_own_license, "notice")
        .when(F.isnotnull("above"), "inherited")
    )
    return join_lookup(
        file_licenses, inherited, "directory", "left", count=inherited_metrics["rows"]
    ).select(
        F.col("id").alias(id_column),
        "path",
        _to_spdx_expression(F.coalesce("licenses", "above.licenses")).alias("license"),
        origin.alias("origin"),
        F.coalesce("similarity", "above.similarity").alias("similarity"),
        F.when(~has_own_license, F.col("above.license_path")).alias("license_path"),
    )
